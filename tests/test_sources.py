import gzip

import pytest

from edgeloom.functions.lines import parse_lines
from edgeloom.operators.graph import simple_edges
from edgeloom.plans.settings import BROADCAST_MAX_ROWS, BUCKET_ROWS
from edgeloom.plans.snapshots import Snapshot
from edgeloom.sources import filesystem
from edgeloom.sources.versioned import AppendTable, KeyedTable
from tests.graphs import LARGEST_ID, SMALLEST_ID, collect_sorted, table

# The malformed lines are synthetic test data.
LINE_PARSE_CASES = {
    "2,1": (1, 2, None),
    "3,3": (3, 3, None),
    '+04,-5,"x,': (-5, 4, None),
    f"{LARGEST_ID},{SMALLEST_ID}": (SMALLEST_ID, LARGEST_ID, None),
    f"{LARGEST_ID + 1},1": (None, None, "overflow"),
    f"1,{SMALLEST_ID - 1}": (None, None, "overflow"),
    f"{LARGEST_ID + 1},x": (None, None, "not_integer"),
    "": (None, None, "short"),
    "7": (None, None, "short"),
    "1;2": (None, None, "short"),
    **dict.fromkeys(
        [
            "src,dst",
            "1,",
            "1,,2",
            "1.0,2",
            "1e3,2",
            "+,1",
            "1L,2",
            "1,\xa02",
            "1,2 ",
            "\t1, 2 ",
        ],
        (None, None, "not_integer"),
    ),
}


@pytest.mark.parametrize("allow_padding", [False, True])
def test_parse_lines_returns_edge_or_error_code(spark, allow_padding):
    lines_df = table(spark, [(text,) for text in LINE_PARSE_CASES], "line_text string")
    expected = (
        {**LINE_PARSE_CASES, "\t1, 2 ": (1, 2, None)}
        if allow_padding
        else LINE_PARSE_CASES
    )
    assert {
        row[0]: row[1:] for row in collect_sorted(parse_lines(lines_df, allow_padding))
    } == expected


def test_filters_do_not_duplicate_parsing_in_query_plan(spark, capsys):
    lines_df = spark.range(1).selectExpr("concat(id, ',1') AS line_text")
    simple_edges(parse_lines(lines_df)).explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


@pytest.mark.parametrize("name", ["", ".", "..", "../up", "/root", "a*"])
def test_child_path_prevents_traversal_and_globbing(spark, name):
    parent, _, basename = filesystem.qualify_path(
        spark, filesystem.child_path("/data", name)
    ).rpartition("/")
    assert parent == "file:/data" and "*" not in basename


def test_keyed_table_merges_versions_and_compacts(spark, tmp_path):
    schema = "id bigint, value string"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["id"], compact_after=2)
    keyed_table.create(table(spark, [(1, "a"), (2, "b")], schema))
    keyed_table.merge(
        1, table(spark, [(2, "c"), (3, "d")], schema), deletes=spark.range(1, 2)
    )
    keyed_table.merge(1, table(spark, [(9, "replayed")], schema))
    keyed_table.merge(2, table(spark, [(1, "e"), (2, None)], schema))
    assert collect_sorted(keyed_table.read(before=2)) == [(2, "c"), (3, "d")]
    keyed_table.merge(3, table(spark, [], schema), deletes=spark.range(3, 4))
    assert collect_sorted(keyed_table.read()) == [(1, "e"), (2, None)]
    assert collect_sorted(keyed_table.read(only=spark.range(2, 9))) == [(2, None)]
    assert len(list(tmp_path.glob("data/*"))) == len(keyed_table.log.commits()) == 2
    with pytest.raises(LookupError):
        keyed_table.read(before=2)


def test_small_merges_do_not_rewrite_large_base_commit(spark, tmp_path, configure):
    configure({BUCKET_ROWS.key: 100})
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], compact_after=3)
    keyed_table.create(spark.range(3000))
    [base_commit] = keyed_table.log.commits()
    for version in range(1, 6):
        keyed_table.merge(
            version,
            spark.range(-version, 1 - version),
            spark.range(version, version + 1),
        )
    assert (
        keyed_table.log.commits()[0] == base_commit
        and len(keyed_table.log.commits()) == 3
    )
    assert collect_sorted(keyed_table.read()) == [
        (n,) for n in range(-5, 3000) if not 1 <= n <= 5
    ]
    assert collect_sorted(keyed_table.read(only=spark.range(-1, 7))) == [
        (-1,),
        (0,),
        (6,),
    ]


def test_compaction_preserves_files_from_other_runs(spark, tmp_path):
    for version in range(4):
        keyed_table = KeyedTable(
            spark, str(tmp_path), "id bigint", ["id"], compact_after=2
        )
        keyed_table.merge(version, spark.range(version, version + 1))
    assert len(keyed_table.log.commits()) == 6 and collect_sorted(
        keyed_table.read()
    ) == [(n,) for n in range(4)]


def test_uncommitted_version_is_not_visible_to_readers(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id bigint")
    append_table.append(1, spark.range(2))
    with pytest.raises(InterruptedError), append_table.log.committing(
        2, "changes"
    ) as output_dir:
        spark.range(50, 60).write.parquet(output_dir)
        raise InterruptedError
    assert collect_sorted(append_table.read()) == [(0,), (1,)]
    append_table.append(2, spark.range(2, 3))
    assert collect_sorted(append_table.read()) == [(0,), (1,), (2,)]


def test_keyed_table_writes_snapshot_directly_and_reads_keys_above_broadcast_limit(
    spark, tmp_path, configure, monkeypatch
):
    configure({BUCKET_ROWS.key: 1000, BROADCAST_MAX_ROWS.key: 20})
    keyed_table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    with monkeypatch.context() as patch:
        patch.delattr("edgeloom.sources.versioned.table_snapshot")
        keyed_table.create(Snapshot(spark.range(3000), 3000))
    keyed_table.merge(1, spark.range(-50, 0), deletes=spark.range(50))
    expected = [(n,) for n in [*range(-50, 0), *range(50, 3000)]]
    assert collect_sorted(keyed_table.read()) == expected
    assert (
        collect_sorted(keyed_table.read(only=Snapshot(spark.range(-100, 100), 200)))
        == expected[:100]
    )
