"""Queries that validate, compare and improve claimed matchings of the friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import augmentation, repair, verification
from edgeloom.operators import claims as reports
from edgeloom.operators.graph import adjacency
from edgeloom.operators.matching import with_mates
from edgeloom.queries.inputs import (
    VIEWS_SQL,
    claims,
    read_earliest_claims,
    read_friend_edges,
    greedy_pass_sql,
    materialize_friend_graph,
)

_CLAIM_KEY = "claim_id"

_VIOLATIONS_SQL = f"""{VIEWS_SQL},
duplicates AS (SELECT claim_id, src, dst, count(*) AS n FROM claimed GROUP BY ALL HAVING n > 1),
strangers AS (SELECT DISTINCT claim_id, src, dst FROM claimed ANTI JOIN edges USING (src, dst)),
overmatched AS (
    SELECT claim_id, id, count(*) AS degree
    FROM (SELECT claim_id, unnest([src, dst]) AS id FROM claimed) GROUP BY ALL HAVING degree > 1),
counts AS (
    SELECT claim_id,
        (SELECT count(*) FROM claimed WHERE claim_id = c.claim_id) AS size,
        (SELECT count(*) FROM duplicates WHERE claim_id = c.claim_id) AS n_duplicate,
        (SELECT count(*) FROM strangers WHERE claim_id = c.claim_id) AS n_foreign,
        (SELECT count(*) FROM overmatched WHERE claim_id = c.claim_id) AS n_overmatched
    FROM claim_ids c),
verdicts AS (
    SELECT *, CASE WHEN n_duplicate > 0 THEN 'duplicate_edge' WHEN n_foreign > 0 THEN 'not_subset'
        WHEN n_overmatched > 0 THEN 'not_matching' ELSE 'valid' END AS status
    FROM counts)"""


def duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that appear more than once within a claim."""
    return verification.duplicate_edges(claims(spark, data_dir), [_CLAIM_KEY])


DUPLICATE_EDGES_SQL = f"{_VIOLATIONS_SQL} FROM duplicates"


def foreign_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claimed pairs that are not in the graph."""
    edges = read_friend_edges(spark, data_dir)
    return verification.foreign_edges(edges, claims(spark, data_dir), [_CLAIM_KEY])


FOREIGN_EDGES_SQL = f"{_VIOLATIONS_SQL} FROM strangers"


def overmatched_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that are matched more than once within a claim."""
    return verification.overmatched_vertices(claims(spark, data_dir), [_CLAIM_KEY])


OVERMATCHED_VERTICES_SQL = f"{_VIOLATIONS_SQL} FROM overmatched"


def verify_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's validation status, size and violation counts."""
    edges = read_friend_edges(spark, data_dir)
    return verification.verify_matching(edges, claims(spark, data_dir), [_CLAIM_KEY])


VERIFY_MATCHING_SQL = f"{_VIOLATIONS_SQL} FROM verdicts"


def compare_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation results for all claims, flagging the largest valid one."""
    edges = read_friend_edges(spark, data_dir)
    return verification.compare_matchings(edges, claims(spark, data_dir), _CLAIM_KEY)


COMPARE_MATCHINGS_SQL = f"""{_VIOLATIONS_SQL}
SELECT *, status = 'valid'
    AND row_number() OVER (PARTITION BY status ORDER BY size DESC, claim_id) = 1 AS is_best
FROM verdicts"""


def matching_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edge overlap and Jaccard similarity for every pair of claims."""
    return reports.matching_overlap(claims(spark, data_dir), _CLAIM_KEY)


MATCHING_OVERLAP_SQL = f"""{VIEWS_SQL},
listed AS (SELECT DISTINCT claim_id, src, dst FROM claimed),
counts AS (
    SELECT a.claim_id AS claim_a, b.claim_id AS claim_b, count(src) AS n_listed,
        count(DISTINCT (src, dst)) FILTER (src IS NOT NULL) AS n_either
    FROM claim_ids a JOIN claim_ids b ON a.claim_id < b.claim_id
        LEFT JOIN listed ON listed.claim_id IN (a.claim_id, b.claim_id)
    GROUP BY ALL)
SELECT claim_a, claim_b, n_listed - n_either AS n_common, n_either,
    n_common / nullif(n_either, 0) AS agreement
FROM counts"""


def coverage_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of vertices matched by each claim, per degree bucket."""
    edges = materialize_friend_graph(spark, data_dir)
    return reports.coverage_by_degree(edges, claims(spark, data_dir), _CLAIM_KEY)


COVERAGE_BY_DEGREE_SQL = f"""{VIEWS_SQL}
SELECT c.claim_id, (2 ** floor(log2(degree)))::BIGINT AS degree_band, count(*) AS n_vertices,
    count(m.id) AS n_matched, count(m.id) / count(*) AS matched_share
FROM (claim_ids c JOIN degrees d ON true)
    LEFT JOIN (SELECT DISTINCT * FROM real_ends) m ON m.claim_id = c.claim_id AND m.id = d.id
GROUP BY ALL"""


def augmentable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's valid pairs that can be replaced by two, proving it is not maximum."""
    edges = materialize_friend_graph(spark, data_dir)
    valid_pairs = reports.get_valid_pairs(edges, claims(spark, data_dir), [_CLAIM_KEY])
    return augmentation.find_augmentable_edges(edges, valid_pairs, [_CLAIM_KEY])


AUGMENTABLE_EDGES_SQL = f"""{VIEWS_SQL},
free_counts AS (
    SELECT m.claim_id, m.id, count(*) AS n_free, min(other) AS first_free
    FROM sound_ends m JOIN spokes USING (id)
        ANTI JOIN sound_ends used ON used.claim_id = m.claim_id AND used.id = other
    GROUP BY ALL)
SELECT s.claim_id, src, dst, a.n_free AS n_free_src, b.n_free AS n_free_dst
FROM sound s
    JOIN free_counts a ON a.claim_id = s.claim_id AND a.id = src
    JOIN free_counts b ON b.claim_id = s.claim_id AND b.id = dst
WHERE a.n_free + b.n_free > 2 OR a.first_free <> b.first_free"""


def repair_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each claim into a valid maximal matching, preserving its valid pairs."""
    edges = materialize_friend_graph(spark, data_dir)
    return repair.repair_matchings(edges, claims(spark, data_dir), _CLAIM_KEY)


REPAIR_MATCHING_SQL = f"""{VIEWS_SQL},
addable AS (
    FROM (claim_ids c JOIN simple ON true)
    ANTI JOIN sound_ends a ON a.claim_id = c.claim_id AND a.id = src
    ANTI JOIN sound_ends b ON b.claim_id = c.claim_id AND b.id = dst),
{greedy_pass_sql("added", "FROM addable", keys=[_CLAIM_KEY])}
SELECT claim_id, src, dst, false AS is_added FROM sound
UNION ALL SELECT claim_id, src, dst, true FROM added"""


def augmented_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's mate in the earliest claim, before and after local augmentation."""
    edges = materialize_friend_graph(spark, data_dir)
    initial_matching = reports.get_valid_pairs(
        edges, *read_earliest_claims(spark, data_dir, 1)
    )
    new_mates = with_mates(
        edges, augmentation.augment_matching(edges, initial_matching)
    )
    old_mates = adjacency(initial_matching.frame, other="old_mate")
    return new_mates.join(old_mates, "id", "left").select("id", "old_mate", "mate")


def merge_two_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid pairs of the two earliest claims into a matching no smaller than either."""
    edges = materialize_friend_graph(spark, data_dir)
    first, second = (
        reports.get_valid_pairs(edges, claim, [_CLAIM_KEY]).frame.select(
            "src", "dst", _CLAIM_KEY
        )
        for claim in read_earliest_claims(spark, data_dir, 2)
    )
    return repair.merge_matchings(first, second)
