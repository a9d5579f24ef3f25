"""Find items that co-occur in two or more baskets without enumerating all pairs per basket.

Two such items and two of their baskets form a four-cycle, which can be detected from its
highest-degree vertex (Chiba and Nishizeki, 1985). If an item's basket count is at most the size of
a basket, that basket is paired with each of the item's smaller baskets, and items are self-joined
on the basket pair. Otherwise, the item is joined directly to the basket's few items. In both
cases, the cost per row is bounded by the minimum of the item's basket count and the basket's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.graph import adjacency, edge_triplets
from edgeloom.plans.settings import shuffle_partitions
from edgeloom.plans.snapshots import lookup, snapshot, table_snapshot

_ITEMS_PER_SALT = 128


def find_repeated_overlaps(basket_items: DataFrame) -> DataFrame:
    """Return ordered item pairs, including self-pairs, with at least 2 ``n_shared`` baskets.

    ``basket_items`` must be a materialized table of distinct (``basket``, ``id``) rows.
    """
    counts = snapshot(_count_baskets_per_item(basket_items))
    sizes = lookup(basket_items.groupBy("basket").agg(F.expr("count(1) AS size")))
    with_sizes = snapshot(
        basket_items.join(counts.for_join(), "id").join(sizes, "basket")
    ).frame
    frequent_item_pairs = (
        with_sizes.filter("n_baskets > size")
        .selectExpr("id AS src", "basket")
        .join(basket_items.selectExpr("id AS dst", "basket"), "basket")
        .groupBy("src", "dst")
        .count()
        .filter("count > 1 AND src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    )
    basket_pairs = (
        with_sizes.filter("n_baskets <= size")
        .selectExpr("id", "struct(size, basket) AS larger")
        .join(with_sizes.selectExpr("id", "struct(size, basket) AS smaller"), "id")
        .filter("smaller < larger")
        .selectExpr("id", "array(larger.basket, smaller.basket) AS baskets")
    )
    pairs = table_snapshot(
        _salted_self_join(snapshot(basket_pairs).frame)
        .union(frequent_item_pairs)
        .distinct()
    )
    symmetric_pairs = adjacency(
        count_shared_baskets(pairs.frame, basket_items), keep=["n_shared"]
    )
    self_pairs = counts.frame.filter("n_baskets > 1").select("id", "id", "n_baskets")
    return symmetric_pairs.selectExpr("id AS src", "neighbor AS dst", "n_shared").union(
        self_pairs
    )


def count_shared_baskets(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Count ``n_shared`` baskets for co-occurring ``pairs``, joining on the rarer item first."""
    by_frequency = (
        "if(src_n_baskets <= dst_n_baskets, array(src, dst), array(dst, src))"
    )
    return (
        edge_triplets(
            pairs.select("src", "dst"),
            _count_baskets_per_item(basket_items),
            {"n_baskets": 0},
        )
        .selectExpr(
            "src", "dst", f"{by_frequency}[0] AS id", f"{by_frequency}[1] AS other"
        )
        .join(basket_items, "id")
        .join(basket_items.withColumnRenamed("id", "other"), ["other", "basket"])
        .groupBy("src", "dst")
        .agg(F.expr("count(1) AS n_shared"))
    )


def _count_baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("id").agg(F.expr("count(1) AS n_baskets"))


def _salted_self_join(df: DataFrame) -> DataFrame:
    """Return the pairs of items that have the same ``baskets`` join key.

    The join's input is small relative to its output, so adaptive query execution would not split
    it. Skewed keys are therefore salted explicitly, and the partition count is fixed.
    """
    salts = lookup(
        df.groupBy("baskets").agg(F.expr(f"ceil(count(1) / {_ITEMS_PER_SALT}) AS n"))
    )
    n_partitions = shuffle_partitions(df.sparkSession)

    def add_salt(end: str, salt: str) -> DataFrame:
        salted = df.join(salts, "baskets").selectExpr(
            "baskets", f"{salt} AS salt", f"id AS {end}"
        )
        return salted.repartition(n_partitions, "baskets", "salt")

    left = add_salt("src", "pmod(xxhash64(id), n)")
    right = add_salt("dst", "explode(sequence(0, n - 1))")
    joined = left.hint("shuffle_hash").join(right, ["baskets", "salt"])
    return joined.filter("src < dst").select("src", "dst")
