"""Exact frequent itemset mining over distinct ``basket`` and ``item`` rows.

Only frequent items can be part of a frequent itemset (the Apriori property), so infrequent items are pruned
first, which bounds basket size by the number of frequent items. Itemsets are pre-aggregated in the task that
generates them; only the partial counts are shuffled.
"""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import union_all
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import RollingTable, materialize

# Baskets with more items than this are split across tasks in blocks of this size.
WIDE_BASKET = 128
# Longer itemsets multiply faster than pairs, so repartition the itemsets of baskets with more items than this.
SHARED_BASKET = 16


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find pairs ``item_a`` < ``item_b`` in at least ``min_baskets`` baskets.

    Support counts are returned as ``baskets_both``, ``baskets_a`` and ``baskets_b``.

    The ``min_baskets - 1`` largest baskets cannot make a pair frequent by themselves, so they are excluded
    from candidate generation and only checked for candidates from other baskets. This makes the cost of
    a catch-all basket that holds nearly every item linear in its size rather than quadratic.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    largest_baskets = materialize(
        basket_sizes.orderBy(F.desc("count"), "basket").limit(min_baskets - 1)
    )
    flagged = basket_items.join(
        largest_baskets.select("basket", F.col("basket").alias("wide_basket")),
        "basket",
        "left",
    )
    frequent_items = materialize(
        flagged.groupBy("item")
        .agg(
            F.count("*").alias("baskets"), F.collect_list("wide_basket").alias("widest")
        )
        .filter(F.col("baskets") >= min_baskets)
    )

    candidates = _count_pairs(
        _build_weighted_baskets(flagged.filter(F.isnull("wide_basket")), frequent_items)
    )
    pair_support = F.col("proposals") + F.size(
        F.array_intersect("widest_a", "widest_b")
    )
    return (
        candidates.join(
            frequent_items.toDF("item_a", "baskets_a", "widest_a"), "item_a"
        )
        .join(frequent_items.toDF("item_b", "baskets_b", "widest_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            pair_support.alias("baskets_both"),
            "baskets_a",
            "baskets_b",
        )
        .filter(F.col("baskets_both") >= min_baskets)
    )


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find every sorted ``itemset`` of two or more items whose support count ``baskets`` is at least ``min_baskets``.

    Each iteration extends the itemsets by one item. Only the frequent ones are stored and seed the next iteration.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    levels = []
    with closing(RollingTable()) as state:
        baskets = state.store(_build_weighted_baskets(basket_items, frequent_items))
        prefixes = _extend_itemsets(
            baskets.withColumns(
                {"itemset": F.slice("items", 1, 0), "position": F.lit(0)}
            )
        )
        while True:
            candidates = _extend_itemsets(_spread(prefixes))
            support_counts = candidates.groupBy("itemset").agg(
                F.sum("weight").alias("baskets")
            )
            levels.append(
                materialize(support_counts.filter(F.col("baskets") >= min_baskets))
            )
            if levels[-1].isEmpty():
                return union_all(levels)
            prefixes = state.store(candidates.join(levels[-1], "itemset", "left_semi"))


def _spread(sets: DataFrame) -> DataFrame:
    is_large_basket = F.size("items") > SHARED_BASKET
    repartitioned = sets.filter(is_large_basket).repartition(
        shuffle_partitions(sets.sparkSession), "items", "itemset"
    )
    return sets.filter(~is_large_basket).union(repartitioned)


def _build_weighted_baskets(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Deduplicate baskets by their sorted frequent ``items``, with the number of baskets as ``weight``."""
    return (
        basket_items.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Compute ``proposals``, the total weight of the baskets in which ``item_a`` precedes ``item_b``."""
    basket_size = F.size("items")
    block_start = F.col("first")
    position = F.col("position")
    blocks = baskets.withColumn(
        "first", F.explode(F.sequence(F.lit(1), basket_size - 1, F.lit(WIDE_BASKET)))
    )
    repartitioned = blocks.filter(block_start > 1).repartition(
        shuffle_partitions(baskets.sparkSession), "items", "first"
    )
    return (
        blocks.filter(block_start == 1)
        .union(repartitioned)
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + WIDE_BASKET, basket_size) - 1
                )
            ),
        )
        .withColumn("item_b", F.explode(F.slice("items", position + 1, basket_size)))
        .groupBy(F.element_at("items", position).alias("item_a"), "item_b")
        .agg(F.sum("weight").alias("proposals"))
    )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each ``itemset`` with each basket item after ``position``, the index of the itemset's last item."""
    next_position = F.explode(F.sequence(F.col("position") + 1, F.size("items")))
    return (
        prefixes.filter(F.col("position") < F.size("items"))
        .withColumn("position", next_position)
        .withColumn(
            "itemset", F.concat("itemset", F.slice("items", F.col("position"), 1))
        )
    )
