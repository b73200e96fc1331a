"""Exact top-N item co-occurrence that scales to many very large baskets.

Generating item pairs is quadratic in basket size, which is too expensive for a crawler's visit, so
large baskets are never self-joined. Instead, items in the same set of large baskets are grouped
into an equivalence class (a ``family``), and families are compared using bitmasks of 64 baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, zeroifnull

from searchtrail.functions.columns import set_hash
from searchtrail.operators.joins import skew_join, lookup_join, tiled_join
from searchtrail.operators.ranking import top_n_per_group
from searchtrail.operators.rows import union_by_name
from searchtrail.operators.sequence import add_global_row_number
from searchtrail.storage.scratch import materialize


def find_top_cooccurrences(
    basket_items: DataFrame, top_n: int, large_threshold: int = 100
) -> DataFrame:
    """Return each item's ``top_n`` co-occurring items, requiring at least two shared baskets.

    ``basket_items`` has distinct pairs of ``basket`` and ``item``. The result has ``item``,
    ``place``, ``companion``, ``shared`` and ``jaccard``; ties go to the smallest ``companion``.
    ``large_threshold`` only selects how a basket is counted and never affects the result.
    """
    basket_items = materialize(basket_items)
    item_counts = materialize(basket_items.groupBy("item").count().filter("count >= 2"))
    basket_items = materialize(
        skew_join(basket_items, item_counts, "item", "left_semi")
    )
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > large_threshold)
    )

    small_basket_items = skew_join(basket_items, large_baskets, "basket", "left_anti")
    pair_counts = (
        small_basket_items.join(
            small_basket_items.withColumnRenamed("item", "companion"), "basket"
        )
        .groupBy("item", "companion")
        .agg(count("*").alias("shared"))
    )
    if not large_baskets.isEmpty():
        ranked_baskets = add_global_row_number(
            large_baskets, [desc("count"), "basket"], "number"
        ).drop("count")
        large_basket_items = lookup_join(
            basket_items, ranked_baskets, "basket", "inner"
        ).drop("basket")
        pair_counts = _add_large_baskets(
            materialize(pair_counts), materialize(large_basket_items), top_n
        )

    candidates = pair_counts.filter("shared >= 2 AND item <> companion")
    top_pairs = materialize(
        top_n_per_group(candidates, "item", [desc("shared"), "companion"], top_n)
    )
    return (
        lookup_join(
            top_pairs,
            item_counts.toDF("companion", "companion_count"),
            "companion",
            "inner",
        )
        .join(item_counts, "item")
        .withColumn("jaccard", expr("shared / (count + companion_count - shared)"))
        .select("item", "place", "companion", "shared", "jaccard")
    )


def _add_large_baskets(
    pair_counts: DataFrame, large_basket_items: DataFrame, top_n: int
) -> DataFrame:
    """Add large-basket counts to ``pair_counts``, plus each item's top large-basket pairs.

    Any other pair in the final top N must share a small basket, so it is already counted.
    """
    families = _assign_item_families(large_basket_items)
    overlaps = _LargeBasketOverlaps(
        lookup_join(large_basket_items, families, "item", "inner")
        .drop("item")
        .distinct()
    )

    # Families are numbered by their smallest item, so only the first few can win a tie-break.
    overlap_desc = desc("in_large")
    top_families = top_n_per_group(
        overlaps.of_several(), "family", [overlap_desc, "other"], top_n + 1
    )
    first_items = top_n_per_group(families, "family", ["item"], top_n + 1)
    first_items = first_items.selectExpr("family AS other", "item AS companion")
    candidates = lookup_join(
        materialize(top_families.drop("place")), first_items, "other", "inner"
    )
    top_candidates = top_n_per_group(
        candidates, "family", [overlap_desc, "companion"], top_n + 1
    )
    large_basket_pairs = lookup_join(
        families,
        top_candidates.select("family", "companion", "in_large"),
        "family",
        "inner",
    )

    other_families = families.toDF("companion", "other", "other_largest")
    pairs_with_families = lookup_join(
        lookup_join(pair_counts, families, "item"),
        other_families,
        "companion",
        heavy=pair_counts,
    )
    pairs_with_overlaps = overlaps.of(materialize(pairs_with_families.dropna()))
    return (
        union_by_name([pair_counts, pairs_with_overlaps, large_basket_pairs])
        .groupBy("item", "companion")
        .agg(F.max(zeroifnull("shared") + zeroifnull("in_large")).alias("shared"))
    )


def _assign_item_families(large_basket_items: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``family`` and the size rank of its ``largest`` basket."""
    item_signatures = materialize(
        large_basket_items.groupBy("item").agg(
            set_hash("number").alias("baskets"), F.min("number").alias("largest")
        )
    )
    representatives = item_signatures.groupBy("baskets").agg(
        F.min("item").alias("least")
    )
    with_family = lookup_join(
        item_signatures,
        add_global_row_number(representatives, ["least"], "family"),
        "baskets",
        "inner",
    )
    return materialize(with_family.select("item", "family", "largest"))


class _LargeBasketOverlaps:
    """Counts the large baskets shared by ``family`` and ``other``, as ``in_large``.

    Families that share two baskets share one that isn't the largest of either. Each family's
    largest basket is therefore excluded from its bitmasks, so a crawler visit that contains every
    item generates no candidate pairs.
    """

    def __init__(self, family_baskets: DataFrame):
        self._holdings = materialize(family_baskets)
        masks = materialize(
            self._holdings.filter("number <> largest")
            .groupBy(expr("number div 64 AS word"), "family", "largest")
            .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS mask"))
        )
        self._in_masks = materialize(
            tiled_join(
                masks,
                masks.toDF("word", "other", "other_largest", "other_mask"),
                "word",
            )
            .filter("(mask & other_mask) <> 0")
            .groupBy("family", "other", "largest", "other_largest")
            .agg(expr("sum(bit_count(mask & other_mask)) AS in_masks"))
        )

    def of_several(self) -> DataFrame:
        """Return all pairs of families that share at least two large baskets."""
        return self._with_largest(self._in_masks).filter("in_large >= 2")

    def of(self, pairs: DataFrame) -> DataFrame:
        mask_overlaps = self._in_masks.drop("largest", "other_largest")
        return self._with_largest(
            materialize(lookup_join(pairs, mask_overlaps, ["family", "other"]))
        )

    def _with_largest(self, pairs: DataFrame) -> DataFrame:
        """Add ``in_large``: the bitmask overlap, plus one if an excluded basket is shared.

        Of two families' largest baskets, only the smaller can belong to both.
        """
        keyed_pairs = pairs.selectExpr(
            "*",
            "IF(largest < other_largest, family, other) AS holder",
            "greatest(largest, other_largest) AS number",
        )
        memberships = self._holdings.selectExpr(
            "family AS holder", "number", "1 AS held"
        )
        total = zeroifnull("in_masks") + zeroifnull("held")
        return lookup_join(keyed_pairs, memberships, ["holder", "number"]).withColumn(
            "in_large", total
        )
