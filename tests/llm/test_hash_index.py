import collections
import hashlib

import pytest

from edgeloom.llm import hash_index
from edgeloom.llm.groups import join_groups
from edgeloom.llm.hash_index import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import sort_rows, create_documents_df, to_document_rows, prose


def normalised(text):
    return (text or "").encode().lower()


def brute_force_dedup(rows):
    ids_by_text = collections.defaultdict(list)
    for id_, text, _ in rows:
        ids_by_text[normalised(text)].append(id_)
    return sort_rows(
        (id_, keep_id, len(ids), id_ == keep_id, hashlib.sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for id_ in ids
    )


def test_matches_brute_force_on_edge_cases(spark, rows):
    assert sort_rows(
        find_exact_duplicates(create_documents_df(spark, rows))
    ) == brute_force_dedup(rows)


def test_ignores_only_ascii_case_and_counts_all_hot_key_duplicates(spark):
    rows = to_document_rows(["Äb", "äb", "äB", "äb ", *["Hot", "hOT", "other"] * 300])
    assert sort_rows(
        find_exact_duplicates(create_documents_df(spark, rows))
    ) == brute_force_dedup(rows)


def test_directory_doubles_only_when_bucket_split_requires_it():
    directory = BucketDirectory()
    for bucket, n_splits, expected_slots in [
        (1, 1, [2, 3]),
        (3, 1, [2, 2, 6, 7]),
        (2, 1, [4, 5, 6, 7]),
    ]:
        directory.split(bucket, n_splits)
        assert directory.slots.tolist() == expected_slots
    directory.split(5, 2)
    assert directory.slots.tolist() == [4] * 4 + [20, 21, 22, 23] + [6] * 4 + [7] * 4


@pytest.mark.parametrize("key_bits", [3, 63])
def test_incremental_inserts_grow_reopened_index_despite_key_collisions(
    spark, tmp_path, key_bits
):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=8000, key_bits=key_bits)

    rows = to_document_rows(prose(n % 150, 12) for n in range(200))
    depths = []
    for batch in (rows[:10], rows[10:60], [], rows[60:199], rows[199:]):
        open_index().insert(create_documents_df(spark, batch))
        depths.append(open_index().directory.depth)
    assert depths[0] == 0 < depths[1] and depths == sorted(depths)
    assert sort_rows(
        open_index().look_up(create_documents_df(spark, rows)).drop("digest")
    ) == brute_force_dedup(rows)
    assert open_index().entries().count() == 150
    assert len(list(tmp_path.glob("00000004-*/buckets/bucket=*"))) == 1


def test_buckets_grow_once_directory_reaches_max_depth(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_index, "_MAX_DEPTH", 2)
    rows = to_document_rows(map(str, range(500)))
    index = HashIndex(spark, str(tmp_path), 1000)
    index.insert(create_documents_df(spark, rows))
    assert (index.directory.depth, index.entries().count()) == (2, 500)


def test_drop_exact_duplicates_keeps_one_row_per_text(spark, rows):
    docs = create_documents_df(spark, rows)
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and set(sort_rows(deduped)) <= set(
        sort_rows(docs)
    )
    actual = [
        (row[0], hashlib.sha256(normalised(row[1])).hexdigest())
        for row in sort_rows(deduped)
    ]
    assert sort_rows(actual) == sort_rows(
        {(keep_id, digest) for _, keep_id, _, _, digest in brute_force_dedup(rows)}
    )


def test_skewed_join_key_is_spread_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 60,
        }
    )
    members = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    groups = members.groupBy("key").count().withColumnRenamed("count", "n_members")
    joined = join_groups(members, groups, "key").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [row["count"] for row in joined.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2500
