"""Count item co-occurrences within array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from trendlake.operators.execution import spread
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import materialize

# Longer arrays are split into blocks of this size, so that each pair of blocks can be expanded in a separate task.
BLOCK_ITEMS = 256


def item_combinations(baskets: DataFrame) -> DataFrame:
    """Generate the pairs ``first`` < ``second`` within each sorted ``items`` array. Sum ``weight`` to count them.

    Duplicate arrays are expanded only once, with their count as the weight.
    """
    unique_baskets = (
        baskets.where(array_size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )

    def explode_block_starts(start: Column) -> Column:
        return explode(sequence(start, array_size("items"), lit(BLOCK_ITEMS)))

    block_pairs = (
        unique_baskets.withColumn("row_start", explode_block_starts(lit(1)))
        .withColumn("column_start", explode_block_starts(col("row_start")))
        .select(
            "weight",
            F.slice("items", "row_start", BLOCK_ITEMS).alias("firsts"),
            when(
                col("column_start") > col("row_start"),
                F.slice("items", "column_start", BLOCK_ITEMS),
            ).alias("seconds"),
        )
    )
    rest_of_block = F.slice("firsts", col("index") + 2, BLOCK_ITEMS)
    return (
        spread(block_pairs, "firsts", "seconds")
        .select("*", posexplode("firsts").alias("index", "first"))
        .select(
            "first",
            explode(coalesce(col("seconds"), rest_of_block)).alias("second"),
            "weight",
        )
    )


def frequent_pairs(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets (``id``, distinct ``items``).

    Returns ``first`` < ``second``, their ``support``, ``first_support`` and ``second_support``. An item with support
    below ``min_support`` cannot be in a frequent pair, so infrequent items are pruned before pairs are generated.
    ``baskets`` is scanned twice.
    """
    basket_items = baskets.select("id", explode("items").alias("item"))
    item_supports = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_support)
    )
    frequent_items = join_splitting_hot_keys(
        basket_items, item_supports, ["item"], "count", ["id"]
    )
    pruned_baskets = frequent_items.groupBy("id").agg(
        sort_array(collect_list("item")).alias("items")
    )
    pairs = (
        item_combinations(pruned_baskets)
        .groupBy("first", "second")
        .agg(F.sum("weight").alias("support"))
        .where(col("support") >= min_support)
    )
    for side, other_side in (("first", "second"), ("second", "first")):
        support_col = f"{side}_support"
        pairs = join_splitting_hot_keys(
            pairs,
            item_supports.toDF(side, support_col),
            [side],
            support_col,
            [other_side],
        )
    return pairs
