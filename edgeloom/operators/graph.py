"""Edge and vertex table utilities: cleaning, conversion and message passing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.draws import DEFAULT_SEED, random_fraction
from edgeloom.plans.joins import join_on_end
from edgeloom.plans.ordering import with_row_number
from edgeloom.plans.snapshots import Snapshot, snapshot


def canonicalize_edges(
    raw_edges: DataFrame, src: str = "src", dst: str = "dst", keep: Sequence[str] = ()
) -> DataFrame:
    """Put the smaller id first and drop rows with a null id, keeping duplicates and self-loops."""
    endpoints_sql = f"cast({src} AS bigint), cast({dst} AS bigint)"
    return raw_edges.filter(f"{src} IS NOT NULL AND {dst} IS NOT NULL").selectExpr(
        *keep, f"least({endpoints_sql}) AS src", f"greatest({endpoints_sql}) AS dst"
    )


def deduplicate_edges(raw_edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return distinct undirected edges, including self-loops, with input counts in ``n_rows``."""
    edges = canonicalize_edges(raw_edges, keep=keys)
    return edges.groupBy(*keys, "src", "dst").agg(F.expr("count(1) AS n_rows"))


def simple_edges(raw_edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return distinct undirected edges with ``src < dst``, excluding self-loops."""
    return canonicalize_edges(raw_edges, keep=keys).filter("src < dst").distinct()


def edge_intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct undirected edges present in both edge lists."""
    left, right = (
        canonicalize_edges(raw_edges).distinct() for raw_edges in (left, right)
    )
    return left.join(right, ["src", "dst"])


def explode_endpoints(edges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two ``id`` rows, one per endpoint."""
    return edges.selectExpr(*keep, "explode(array(src, dst)) AS id")


def adjacency(
    edges: DataFrame, keep: Sequence[str] = (), other: str = "neighbor"
) -> DataFrame:
    """Return each edge in both directions, as ``id`` and the column named by ``other``."""
    both_directions = "array(struct(src AS a, dst AS b), struct(dst AS a, src AS b))"
    return edges.selectExpr(*keep, f"inline({both_directions}) AS (id, {other})")


def graph_vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct endpoints of canonical edges."""
    return explode_endpoints(edges, keys).distinct()


def random_vertex_weights(vertices: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a reproducible random ``weight``, uniform in [0, 1)."""
    return vertices.withColumn("weight", F.expr(random_fraction(seed, "weight", "id")))


def edge_triplets(
    edges: DataFrame,
    vertices: DataFrame | Snapshot,
    defaults: Mapping[str, object],
    ends: Sequence[str] = ("src", "dst"),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join in the vertex columns named in ``defaults`` as ``src_<name>`` and ``dst_<name>``.

    ``vertices`` must have one row per id. Missing or null values are filled from ``defaults``.
    """
    columns = [*keys, "id", *defaults]
    if not isinstance(vertices, Snapshot):
        vertices = snapshot(vertices.select(columns))
    attributes = vertices.for_join().select(columns)
    for endpoint in ends:
        filled_columns = (
            F.coalesce(name, F.lit(default)).alias(f"{endpoint}_{name}")
            for name, default in defaults.items()
        )
        edges = join_on_end(edges, attributes, endpoint, "left", keys).select(
            *edges.columns, *filled_columns
        )
    return edges


def with_source_weight(
    edges: DataFrame,
    weights: DataFrame | Snapshot | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``src_weight`` from ``weights`` if given (0.0 when missing or null), else at random."""
    if weights is not None:
        return edge_triplets(edges, weights, {"weight": 0.0}, ends=["src"])
    random_weight = random_fraction(seed, "weight", "src")
    return edges.selectExpr("*", f"{random_weight} AS src_weight")


def rank_edges_by_source_weight(
    edges: DataFrame, weights: DataFrame | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Number canonical edges from 1 by ascending weight of ``src``, then by ``src`` and ``dst``."""
    # Salt the sort with the partition id so a heavily duplicated edge can span range partitions.
    salted = edges.selectExpr("src", "dst", "spark_partition_id() AS origin")
    order_by = ["src_weight", "src", "dst", "origin"]
    numbered = with_row_number(
        with_source_weight(salted, weights, seed), order_by, "position"
    )
    return numbered.frame.selectExpr("position", "src", "dst", "src_weight AS weight")


def aggregate_neighbors(
    triplets: DataFrame, to_src: Column, to_dst: Column, *agg_exprs: Column
) -> DataFrame:
    """Send a message from every edge to each endpoint, and aggregate the messages per vertex.

    Null messages are dropped, and a vertex that receives none has no row. ``agg_exprs`` aggregate
    the ``message`` column; partial aggregation before the shuffle keeps high-degree vertices cheap.
    """
    message_array = F.array(
        F.struct(F.expr("src AS id"), to_src.alias("message")),
        F.struct(F.expr("dst AS id"), to_dst.alias("message")),
    )
    messages = triplets.select(F.inline(message_array)).filter("message IS NOT NULL")
    return messages.groupBy("id").agg(*agg_exprs)
