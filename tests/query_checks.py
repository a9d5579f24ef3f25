"""Helpers for running the built-in queries and validating their results."""

import collections
import inspect

from edgeloom.queries import (
    changes,
    claims,
    graph,
    history,
    independent_sets,
    matchings,
    neighborhoods,
    streams,
)
from tests.graphs import collect_sorted
from tests.query_laws import PROPERTY_CHECKS

# Queries whose reference SQL is named after what it computes rather than <QUERY_NAME>_SQL.
SQL_OVERRIDES = {
    graph.canonical_edge_blocks: graph.EDGE_BLOCKS_SQL,
    matchings.resumable_id_order_matching: matchings.ID_ORDER_MATCHING_SQL,
    changes.update_matching_after_changes: changes.UPDATE_MATCHING_SQL,
    streams.stream_edge_files: streams.INGESTED_EDGES_SQL,
    streams.stream_current_edges: streams.CURRENT_EDGES_SQL,
    streams.stream_vertex_degrees: streams.CHANGED_DEGREES_SQL,
    streams.stream_block_activity: streams.BLOCK_ACTIVITY_SQL,
    streams.stream_greedy_matching: streams.ARRIVAL_ORDER_MATCHING_SQL,
    streams.stream_verify_claims: streams.CLAIM_VERDICTS_SQL,
    streams.stream_violation_alerts: streams.VIOLATION_ALERTS_SQL,
}


def get_reference_sql(query):
    default_sql_name = f"{query.__name__.upper()}_SQL"
    return SQL_OVERRIDES.get(query) or getattr(
        inspect.getmodule(query), default_sql_name, None
    )


def assert_query_result(query, columns, rows, data):
    if query in PROPERTY_CHECKS:
        PROPERTY_CHECKS[query](rows, data)
        return
    expected = data.sql(get_reference_sql(query))
    assert columns == expected.column_names
    expected_rows = zip(*(column.to_pylist() for column in expected.columns))
    assert collections.Counter(rows) == collections.Counter(expected_rows)


def run(spark, data, query, output_dir=None):
    use_output_dir = output_dir and "output_dir" in inspect.signature(query).parameters
    result_df = query(spark, data.folder, *[str(output_dir)] * bool(use_output_dir))
    return result_df.columns, collect_sorted(result_df)
