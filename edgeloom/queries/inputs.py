"""Spark readers and SQL views of the input tables, shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.graph import canonicalize_edges, simple_edges
from edgeloom.operators.neighborhoods import VertexSets
from edgeloom.plans.snapshots import table_snapshot
from edgeloom.sources.tables import read_table


def read_friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the friendships as canonical edges, keeping duplicates and self-loops."""
    return canonicalize_edges(read_table(spark, data_dir, "friend_edges"))


def read_friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the friendships as a simple graph, without duplicates or self-loops."""
    return simple_edges(read_table(spark, data_dir, "friend_edges"))


def materialize_friend_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the result of ``read_friend_graph`` for operators that scan it repeatedly."""
    return table_snapshot(read_friend_graph(spark, data_dir)).frame


def vertex_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_attrs")


def vertex_sets(spark: SparkSession, data_dir: str) -> VertexSets:
    return VertexSets(read_table(spark, data_dir, "vertex_sets"), "set_id")


def claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claimed_edges")


def read_earliest_claims(
    spark: SparkSession, data_dir: str, count: int
) -> list[DataFrame]:
    """Return a DataFrame for each of the ``count`` lowest-ID claims, padding with empty ones."""
    frame = claims(spark, data_dir)
    ids = [
        row.claim_id
        for row in frame.select("claim_id").distinct().sort("claim_id").take(count)
    ]
    return [frame.filter(F.col("claim_id").isin(ids[i : i + 1])) for i in range(count)]


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_changes")


def pairs_sql(table: str, *extra_columns: str) -> str:
    """Build SQL that selects the edges with non-null endpoints, smaller ID first."""
    columns = ", ".join(
        [*extra_columns, "least(src, dst) AS src", "greatest(src, dst) AS dst"]
    )
    return f"SELECT {columns} FROM {table} WHERE src IS NOT NULL AND dst IS NOT NULL"


def block_sql(k: int | str = 4) -> str:
    """Build the SQL expressions for an edge's ``block_lo`` and ``block_hi`` columns."""
    remainders = f"src % {k}, dst % {k}"
    return (
        f"least({remainders})::INT AS block_lo, greatest({remainders})::INT AS block_hi"
    )


def parsed_lines_sql(table: str, padding: str = "") -> str:
    """Build SQL that adds ``is_numeric``, ``is_good`` and, for valid lines, ``src`` and ``dst``."""
    int_pattern = f"'{padding}[+-]?[0-9]+{padding}'"
    return f"""
    SELECT *, if(is_good, least(a, b), NULL) AS src, if(is_good, greatest(a, b), NULL) AS dst
    FROM (
        SELECT *,
            regexp_full_match(split_part(line_text, ',', 1), {int_pattern})
                AND regexp_full_match(split_part(line_text, ',', 2), {int_pattern}) AS is_numeric,
            try_cast(split_part(line_text, ',', 1) AS BIGINT) AS a,
            try_cast(split_part(line_text, ',', 2) AS BIGINT) AS b,
            is_numeric AND a IS NOT NULL AND b IS NOT NULL AS is_good
        FROM {table})"""


def greedy_pass_sql(
    name: str, source: str, order: str = "src", keys: Sequence[str] = ()
) -> str:
    """Build CTEs that define ``name`` as the greedy matching of ``source`` sorted by ``order``."""
    group_key = f"concat_ws('/', {', '.join(keys)})" if keys else "''"
    return f"""
{name}_turns AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {order}, src, dst) AS turn FROM ({source})),
{name}_steps AS (
    SELECT {group_key} AS g, src, dst, turn, false AS won FROM {name}_turns
    UNION ALL (
        WITH live AS (FROM {name}_steps WHERE NOT won),
        firsts AS (
            SELECT min(turn) AS turn FROM (SELECT g, unnest([src, dst]) AS id, turn FROM live)
            GROUP BY g, id),
        winners AS (
            FROM live SEMI JOIN (FROM firsts GROUP BY turn HAVING count(*) = 2) USING (turn)),
        used AS (SELECT g, unnest([src, dst]) AS id FROM winners)
        SELECT g, src, dst, turn, true FROM winners
        UNION ALL
        FROM live
            ANTI JOIN used a ON a.g = live.g AND a.id = live.src
            ANTI JOIN used b ON b.g = live.g AND b.id = live.dst)),
{name} AS (FROM {name}_turns SEMI JOIN (FROM {name}_steps WHERE won) USING (turn))"""


VIEWS_SQL = f"""
WITH RECURSIVE
edges AS ({pairs_sql("friend_edges")}),
ends AS (SELECT src AS id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
end_counts AS (SELECT id, count(*) AS degree FROM ends GROUP BY id),
simple AS (SELECT DISTINCT src, dst FROM edges WHERE src < dst),
spokes AS (SELECT src AS id, dst AS other FROM simple UNION ALL SELECT dst, src FROM simple),
degrees AS (SELECT id, count(*) AS degree FROM spokes GROUP BY id),
weighted AS (
    SELECT src, dst, coalesce(weight, 0) AS weight FROM simple LEFT JOIN vertex_attrs ON id = src),
set_ids AS (SELECT DISTINCT set_id FROM vertex_sets),
members AS (SELECT DISTINCT set_id, id FROM vertex_sets WHERE id IS NOT NULL),
claim_ids AS (SELECT DISTINCT claim_id FROM claimed_edges),
claimed AS ({pairs_sql("claimed_edges", "claim_id")}),
real_pairs AS (SELECT DISTINCT claim_id, src, dst FROM claimed SEMI JOIN simple USING (src, dst)),
real_ends AS (SELECT claim_id, unnest([src, dst]) AS id FROM real_pairs),
lone_ends AS (FROM real_ends GROUP BY claim_id, id HAVING count(*) = 1),
sound AS (
    FROM real_pairs p
    SEMI JOIN lone_ends a ON a.claim_id = p.claim_id AND a.id = p.src
    SEMI JOIN lone_ends b ON b.claim_id = p.claim_id AND b.id = p.dst),
sound_ends AS (SELECT claim_id, unnest([src, dst]) AS id FROM sound),
changes AS (
    {pairs_sql("edge_changes", "DISTINCT change_id", "changed_at", "arrived_at", "op")}
        AND src <> dst AND op IN ('add', 'remove')),
latest AS (
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT src, dst, changed_at FROM simple FULL JOIN latest USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove')"""
