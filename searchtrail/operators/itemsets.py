"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a pasted 35-word query that is searched a few times would
yield 2^35 itemsets. This module mines level by level instead and extends only frequent itemsets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    product,
    sort_array,
)

from searchtrail.operators.joins import skew_join, lookup_join
from searchtrail.operators.rows import collect_scalar, union_by_name
from searchtrail.storage.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    min_support_ratio: Fraction,
    max_size: int,
) -> DataFrame:
    """Return frequent sets of 2 to ``max_size`` sorted ``items`` with ``support`` and ``lift``.

    ``basket_items`` has distinct pairs of ``basket`` and ``item``. Infrequent items are pruned
    before baskets are collected into arrays. The number of frequent items is at most the mean
    basket size divided by ``min_support_ratio``, which bounds the arrays for any basket or dataset.
    """
    basket_items = materialize(basket_items)
    num_baskets = collect_scalar(basket_items, count_distinct("basket"))
    is_frequent = col("support") >= max(
        min_support, math.ceil(num_baskets * min_support_ratio)
    )
    item_supports = basket_items.groupBy("item").agg(count("*").alias("support"))
    frequent_items = materialize(item_supports.filter(is_frequent))

    # Each row represents ``weight`` baskets containing ``prefix`` followed by the ``tail`` items.
    projected = (
        skew_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("tail"))
        .select(F.slice("tail", 1, 0).alias("prefix"), "tail", lit(1).alias("weight"))
    )
    levels = []
    for size in range(2, max_size + 1):
        projected = materialize(_extend_prefixes(projected))
        level = materialize(
            projected.select("prefix", explode("tail").alias("item"), "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("support"))
            .filter(is_frequent)
        )
        levels.append(
            level.selectExpr("array_append(prefix, item) AS items", "support")
        )
        if size < max_size:
            projected = _keep_frequent_tails(projected, level)

    support_ratios = frequent_items.select(
        "item", (col("support") / num_baskets).alias("share")
    )
    return (
        union_by_name(levels)
        .withColumn("item", explode("items"))
        .join(support_ratios, "item")
        .groupBy("items", "support")
        .agg((col("support") / num_baskets / product("share")).alias("lift"))
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item in turn, and sum the weights of duplicate rows."""
    return (
        projected.select("*", posexplode("tail").alias("index", "item"))
        .filter("index + 1 < size(tail)")
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("tail", col("index") + 2, F.size("tail")).alias("tail"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _keep_frequent_tails(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    extensions = frequent.groupBy("prefix").agg(
        collect_list("item").alias("extensions")
    )
    return lookup_join(projected, extensions, "prefix", "inner").select(
        "prefix",
        sort_array(array_intersect("extensions", "tail")).alias("tail"),
        "weight",
    )
