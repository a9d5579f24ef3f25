"""Reports and recommendations based on the run history of the matching job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs import advisor
from edgeloom.plans.snapshots import lookup, snapshot, table_snapshot
from edgeloom.sources.edge_files import listed_pairs
from edgeloom.sources.tables import read_table


def tabulate_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, OOM failures and top result per graph and variant, flagging the best."""
    return advisor.summarize_runs(read_table(spark, data_dir, "run_history"))


TABULATE_RUN_HISTORY_SQL = f"""
WITH variants AS (SELECT unnest({list(advisor.STANDARD_VARIANTS)}) AS variant),
runs AS (
    SELECT *, coalesce(out_of_memory, false) AS failed
    FROM run_history SEMI JOIN variants USING (variant)
    WHERE n_edges > 0 AND (failed OR (size > 0 AND seconds > 0 AND isfinite(seconds)))),
counts AS (
    SELECT graph_name, n_edges, v.variant, count(*) FILTER (r.variant = v.variant) AS n_runs,
        count(*) FILTER (r.variant = v.variant AND failed) AS n_failed
    FROM runs r, variants v GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY graph_name, n_edges ORDER BY size DESC, seconds, run_id) AS place
    FROM runs WHERE NOT failed),
best AS (FROM placed QUALIFY place = min(place) OVER (PARTITION BY graph_name, n_edges, variant))
SELECT counts.*, run_id AS best_run_id, size, seconds, coalesce(place = 1, false) AS is_best
FROM counts LEFT JOIN best USING (graph_name, n_edges, variant)"""


def choose_matching_variant(
    spark: SparkSession, data_dir: str, published: Sequence[str] = ()
) -> DataFrame:
    """Use the run history to recommend a variant for each graph file the matching job accepts.

    ``published`` lists output directories of the publishing job whose runs are also included.
    """
    pairs = table_snapshot(
        listed_pairs(read_table(spark, data_dir, "graph_lines"), "graph_name")
    )
    invalid_graphs = lookup(pairs.frame.filter("src IS NULL").select("graph_name"))
    edges = pairs.frame.filter("src < dst").join(
        invalid_graphs, "graph_name", "left_anti"
    )
    profiles = snapshot(advisor.compute_graph_profiles(edges))
    pairs.release()
    history = read_table(spark, data_dir, "run_history")
    for path in published:
        history = history.union(
            spark.read.parquet(f"{path}/results").select(history.columns)
        )
    return advisor.recommend_variants(profiles.frame, history)
