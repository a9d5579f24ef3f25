"""Train models on a prior matching, using only structural graph features.

Training examples are binned on a grid over the features, and the model is fitted to the cell
means, weighted by their counts. ``cell_width`` is the bin width; most features are natural
logarithms, so 0.5 groups degrees within a factor of 1.65. With 0, only identical examples are
grouped, which is equivalent to fitting every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.claims import get_claimed_edges
from edgeloom.operators.degrees import vertex_degrees
from edgeloom.operators.graph import (
    adjacency,
    edge_triplets,
    graph_vertices,
    simple_edges,
)
from edgeloom.operators.matching import materialize_matching
from edgeloom.plans.joins import flag_edges_with_prefilter, join_on_end
from edgeloom.plans.snapshots import lookup, snapshot, table_snapshot

DEFAULT_CELL_WIDTH = 0.5

_HOLDOUT_MODULUS = 5

# Aggregates over the degrees of a vertex's neighbours. A low-degree neighbour is a likely match,
# so a vertex's demand is the sum of its neighbours' inverse degrees.
_PROFILE_AGGREGATES = {
    "degree": "count(1)",
    "demand": "sum(1 / degree)",
    "top_demand": "1 / min(degree)",
}
# Feature templates for one vertex; {0} is the prefix of its profile columns.
_FEATURES = ("ln({0}degree)", "1 / {0}degree", "ln({0}demand)", "{0}top_demand")


def compute_vertex_profiles(edges: DataFrame) -> DataFrame:
    """Compute per-vertex degree and neighbour-degree aggregates from materialized simple edges."""
    neighbor_degrees = join_on_end(
        adjacency(edges), lookup(vertex_degrees(edges)), "neighbor"
    )
    return neighbor_degrees.groupBy("id").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in _PROFILE_AGGREGATES.items())
    )


def predict_unmatched_risk(
    edges: DataFrame, prior_matching: DataFrame, cell_width: float = DEFAULT_CELL_WIDTH
) -> DataFrame:
    """Return each vertex's ``unmatched`` label from ``prior_matching`` and its predicted ``risk``.

    A fifth of the vertices are ``held_out`` of training for model evaluation.
    """
    matched = graph_vertices(get_claimed_edges(edges, prior_matching)).selectExpr(
        "id", "true AS seen"
    )
    examples = snapshot(
        compute_vertex_profiles(edges)
        .join(matched, "id", "left")
        .selectExpr(
            "*", "seen IS NULL AS unmatched", f"id % {_HOLDOUT_MODULUS} = 0 AS held_out"
        )
    ).frame
    features = [feature.format("") for feature in _FEATURES]
    risk = _fit_logistic_model(examples, features, "unmatched", cell_width)
    return examples.select("id", "unmatched", "held_out", risk.alias("risk"))


def learned_priority_matching(
    edges: DataFrame, prior_matching: DataFrame, cell_width: float = DEFAULT_CELL_WIDTH
) -> DataFrame:
    """Return each edge's ``claimed`` label (in ``prior_matching``) and its predicted ``score``.

    ``matched`` flags the greedy matching by descending score. The edges of a fifth of the source
    vertices are held out of training for model evaluation.
    """
    labelled = flag_edges_with_prefilter(
        edges, snapshot(simple_edges(prior_matching)), "claimed"
    )
    triplets = edge_triplets(
        labelled, compute_vertex_profiles(edges), dict.fromkeys(_PROFILE_AGGREGATES)
    )
    holdout_expr = f"src % {_HOLDOUT_MODULUS} = 0 AS held_out"
    examples = table_snapshot(triplets).frame.selectExpr("*", holdout_expr)
    # Features are symmetric in the endpoints, so the model cannot learn which has the smaller id.
    features = [
        f"{sql_func}({feature.format('src_')}, {feature.format('dst_')})"
        for feature in _FEATURES
        for sql_func in ("least", "greatest")
    ]
    features.append("ln(src_degree + dst_degree)")
    score = _fit_logistic_model(examples, features, "claimed", cell_width)
    scored = examples.select("src", "dst", "claimed", score.alias("score"))
    matching = materialize_matching(scored.drop("claimed"), [F.desc("score")])
    return flag_edges_with_prefilter(scored, matching, "matched")


def _fit_logistic_model(
    examples: DataFrame, features: Sequence[str], label: str, cell_width: float
) -> Column:
    """Fit a logistic regression on the rows not ``held_out`` and return it as a column expression.

    A single scan bins all examples into the cells of a grid over the features. The optimiser then
    iterates over the weighted cells, whose number hardly grows with the graph.
    """
    feature_means = ", ".join(f"avg({feature})" for feature in features)
    cell_keys = (
        [f"floor(({sql}) / {cell_width}D)" for sql in features]
        if cell_width
        else features
    )
    cells = snapshot(
        examples.filter("NOT held_out")
        .groupBy(*map(F.expr, cell_keys))
        .agg(
            F.expr(f"array({feature_means}) AS center"),
            F.expr(f"array(count_if(NOT {label}), count_if({label})) AS counts"),
        )
        .selectExpr("center", "posexplode(counts) AS (label, weight)")
        .filter("weight > 0"),
        n_positive="count_if(label = 1)",
    )
    if cells.measures["n_positive"] in (0, cells.rows):
        return F.lit(cells.measures["n_positive"] / cells.rows if cells.rows else 0.5)
    model = LogisticRegression(weightCol="weight", tol=1e-5, regParam=1e-4).fit(
        cells.frame.withColumn("features", array_to_vector(F.col("center")))
    )
    terms = (
        f"{coef}D * ({sql})"
        for coef, sql in zip(model.coefficients.toArray(), features)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")
