"""Match items by descending basket co-occurrence, without enumerating all pairs in large baskets.

Small baskets are self-joined to generate candidate pairs. In a large basket, each item is paired
only with a short window of the following items. Items that share several large baskets are found
through equivalence classes, one per combination of large baskets, and likewise get a window into
each class that overlaps their own. The matching is exact up to the first item that exhausts a
window without a match; from that point the windows are rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.matching import materialize_matching
from edgeloom.operators.overlaps import count_shared_baskets, find_repeated_overlaps
from edgeloom.plans.joins import edges_avoiding
from edgeloom.plans.ordering import with_running_totals
from edgeloom.plans.snapshots import Snapshot, lookup, snapshot, union_all

# Sort key that gives a pair's rank in the greedy matching order.
_PAIR_SORT_KEY = "struct(-n_baskets AS weakness, src, dst)"


def match_by_cooccurrence(
    basket_items: DataFrame, max_listed_basket: int = 64, window: int = 16
) -> DataFrame:
    """Greedily match items (``id``) by ``n_baskets``, their number of shared ``basket`` values.

    Ties go to the smaller ``(src, dst)``. ``max_listed_basket`` and ``window`` affect only
    performance, not the result.
    """
    basket_items = snapshot(
        basket_items.select("basket", "id").dropna().distinct()
    ).frame
    large_baskets = snapshot(
        basket_items.groupBy("basket").count().filter(f"count > {max_listed_basket}")
    )
    pair_counts = _count_cooccurrences(
        basket_items.join(large_baskets.for_join(), "basket", "left_anti")
    )
    if not large_baskets.rows:
        return _match(pair_counts).frame
    large_basket_items = snapshot(
        basket_items.join(large_baskets.for_join(), "basket", "left_semi")
    ).frame
    pair_counts = snapshot(
        pair_counts.join(
            count_shared_baskets(pair_counts, large_basket_items),
            ["src", "dst"],
            "left",
        ).selectExpr("src", "dst", "n_baskets + coalesce(n_shared, 0) AS n_baskets")
    )
    pools = snapshot(_build_candidate_pools(large_basket_items))
    finalized_matches = []
    while True:
        window_pairs = snapshot(_build_window_links(pools.frame, window)).frame
        matching = _match(
            pair_counts.frame.unionByName(window_pairs.drop("ends_window"))
        )
        cutoff_rank = _find_first_exhausted_rank(window_pairs, matching)
        if cutoff_rank is None:
            return union_all([*finalized_matches, matching.frame])
        confirmed = snapshot(
            matching.frame.filter(f"{_PAIR_SORT_KEY} <= {cutoff_rank}")
        )
        finalized_matches.append(confirmed.frame)
        pair_counts = snapshot(
            edges_avoiding(pair_counts.frame, confirmed.ids().for_join())
        )
        pools = snapshot(
            pools.frame.join(confirmed.ids().for_join(), "id", "left_anti")
        )


def _match(pairs: DataFrame) -> Snapshot:
    return materialize_matching(
        pairs.select("src", "dst", "n_baskets"), [F.desc("n_baskets")]
    )


def _count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count the small baskets shared by each pair of co-occurring items."""
    src_items, dst_items = (
        basket_items.selectExpr("basket", f"id AS {endpoint}")
        for endpoint in ("src", "dst")
    )
    pairs = src_items.join(dst_items, "basket").filter("src < dst")
    return pairs.groupBy("src", "dst").agg(F.expr("count(1) AS n_baskets"))


def _hash_basket_sets(basket_items: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each item's basket set, without collecting a list per item."""
    hash_exprs = ", ".join(f"bit_xor(xxhash64({salt}, basket))" for salt in (0, 1))
    return basket_items.groupBy("id").agg(
        F.expr(f"concat_ws(':', {hash_exprs}) AS class")
    )


def _build_candidate_pools(basket_items: DataFrame) -> DataFrame:
    """Return member rows for each basket and class, and probe rows for items to pair with them.

    A probe item shares at least ``n_large`` large baskets with every member of the pool.
    """
    item_classes = snapshot(_hash_basket_sets(basket_items))
    basket_classes = (
        basket_items.join(item_classes.for_join(), "id")
        .selectExpr("basket", "class AS id")
        .distinct()
    )
    class_overlaps = find_repeated_overlaps(
        snapshot(basket_classes).frame
    ).withColumnRenamed("src", "class")
    basket_members = basket_items.selectExpr("concat('basket ', basket) AS pool", "id")
    members = basket_members.union(item_classes.frame.select("class", "id"))
    return (
        item_classes.frame.join(class_overlaps, "class")
        .selectExpr("dst AS pool", "id", "n_shared AS n_large")
        .union(basket_members.withColumn("n_large", F.lit(1)))
        .unionByName(members, allowMissingColumns=True)
        .withColumn("is_member", F.isnull("n_large"))
    )


def _build_window_links(pools: DataFrame, window: int) -> DataFrame:
    """Pair each probe item with the next ``window`` members of its pool that have a larger id."""
    # A running count indexes the members and gives each probe row the preceding member's index.
    indexed = with_running_totals(
        pools, ["pool", "id", F.desc("is_member")], {"seat": "int(is_member)"}
    )
    indexed = snapshot(indexed.frame).frame
    members = indexed.filter("is_member")
    last_indexes = lookup(members.groupBy("pool").agg(F.expr("max(seat) AS last_seat")))
    return (
        indexed.filter("NOT is_member")
        .join(last_indexes, "pool")
        .filter("seat < last_seat")
        .selectExpr(
            "*",
            f"explode(sequence(seat + 1, least(seat + {window}, last_seat))) AS wanted",
        )
        .join(lookup(members.selectExpr("seat AS wanted", "id AS dst")), "wanted")
        .selectExpr(
            "id AS src",
            "dst",
            "n_large AS n_baskets",
            f"wanted = seat + {window} AND wanted < last_seat AS ends_window",
        )
    )


def _find_first_exhausted_rank(
    window_pairs: DataFrame, matching: Snapshot
) -> str | None:
    """Return SQL for the earliest rank at which an item exhausts a window unmatched, or None."""
    match_ranks = matching.frame.selectExpr(
        "explode(array(src, dst)) AS item", f"{_PAIR_SORT_KEY} AS matched"
    )
    rank = (
        window_pairs.filter("ends_window")
        .selectExpr("src AS item", f"{_PAIR_SORT_KEY} AS turn")
        .join(match_ranks, "item", "left")
        .filter("matched IS NULL OR matched > turn")
        .agg(F.min("turn"))
        .first()[0]
    )
    if rank is None:
        return None
    return (
        f"struct({rank.weakness}L AS weakness, {rank.src}L AS src, {rank.dst}L AS dst)"
    )
