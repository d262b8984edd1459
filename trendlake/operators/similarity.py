"""An exact set similarity self-join that avoids an all-pairs comparison.

Uses the prefix and positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008): with every set sorted
by ascending item frequency, two similar sets must share an item in their prefixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from trendlake.operators.execution import spread, with_column_no_pushdown
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import cut_lineage, materialize, materialize_result

# Target shard size for sets that share an item, and for rows that share a set.
SHARD_ROWS = 2_000
# Keeps rounding errors from making a filter stricter than the threshold.
_EPSILON = 1e-9


def find_similar_sets(rows: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of rows (``id``, distinct ``items``) with a Jaccard similarity of at least ``threshold``.

    Returns ``id_a`` < ``id_b``, the number of ``shared`` items and ``jaccard``. Identical sets are
    deduplicated before matching, and only the final matches are expanded back to row pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and be at most 1")
    digest = unhex(sha2(to_json(sort_array("items")), 256))
    members = materialize(
        rows.where(array_size("items") > 0).select("id", "items", digest.alias("set"))
    )
    sets = materialize(
        members.groupBy("set").agg(
            first("items").alias("items"), count("*").alias("copies")
        )
    )

    exact_duplicates = sets.where(col("copies") > 1).select(
        col("set").alias("set_a"),
        col("set").alias("set_b"),
        array_size("items").alias("shared"),
        lit(1.0).alias("jaccard"),
    )
    matches = materialize_result(
        rows.sparkSession,
        lambda: _find_similar_pairs(_order_tokens_by_frequency(sets), threshold),
    )
    return _expand_to_row_pairs(matches.unionByName(exact_duplicates), members, sets)


def _shards(rows: Column) -> Column:
    return ceil(rows / SHARD_ROWS)


def _order_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its items as numeric ``tokens``, in ascending order of frequency.

    Items that occur in only one set would sort first and can never match, so they only count towards the size.
    """
    set_items = sets.select(
        "set", array_size("items").alias("size"), explode("items").alias("item")
    )
    vocabulary = materialize(
        set_items.groupBy("item")
        .agg(count("*").alias("uses"))
        .where(col("uses") > 1)
        .withColumn("token", monotonically_increasing_id())
    )
    tokens = sort_array(collect_list(struct("uses", "token")))["token"]
    encoded = join_splitting_hot_keys(set_items, vocabulary, ["item"], "uses", ["set"])
    return cut_lineage(encoded.groupBy("set", "size").agg(tokens.alias("tokens")))


def _prefix_postings(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return a row per set and prefix ``token``, with its ``shards`` count and the tokens ``remaining`` (inclusive)."""
    postings = (
        token_sets.select("*", posexplode("tokens").alias("index", "token"))
        .withColumn("remaining", array_size("tokens") - col("index"))
        .where(col("remaining") >= (threshold - _EPSILON) * col("size"))
    )
    hot_tokens = (
        postings.groupBy("token")
        .agg(_shards(count("*")).alias("shards"))
        .where(col("shards") > 1)
    )
    return postings.join(materialize(hot_tokens), "token", "left").fillna({"shards": 1})


def _find_similar_pairs(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs of distinct sets, emitting each pair only once, for its rarest shared token."""
    postings = _prefix_postings(token_sets, threshold)
    num_shards = col("shards")
    # Two sets are similar if their overlap is at least this fraction of the sum of their sizes.
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    smaller = postings.where(
        col("remaining") >= 2 * min_overlap_ratio * col("size")
    ).withColumn("shard", explode(sequence(lit(0), num_shards - 1)))
    larger = postings.withColumn("shard", pmod(xxhash64("set"), num_shards))
    a, b = (spread(side, "token", "shard") for side in (smaller, larger))

    total_size = col("a.size") + col("b.size")
    is_canonical_order = (col("a.size") < col("b.size")) | (
        (col("a.size") == col("b.size")) & (col("a.set") < col("b.set"))
    )
    candidates = (
        a.alias("a")
        .join(b.alias("b").hint("merge"), ["token", "shard"])
        .where(
            (least("a.remaining", "b.remaining") >= min_overlap_ratio * total_size)
            & is_canonical_order
        )
    )
    overlap = array_size("common")
    jaccard = overlap / (total_size - overlap)
    return (
        with_column_no_pushdown(
            candidates, "common", array_intersect("a.tokens", "b.tokens")
        )
        .where((get("common", 0) == col("token")) & (jaccard >= threshold))
        .select(
            col("a.set").alias("set_a"),
            col("b.set").alias("set_b"),
            overlap.alias("shared"),
            jaccard.alias("jaccard"),
        )
    )


def _expand_to_row_pairs(
    matches: DataFrame, members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand set pairs into row pairs, sharded so that no task gets all rows of a heavily duplicated set."""
    id_shards = (
        join_splitting_hot_keys(
            members, sets.select("set", "copies"), ["set"], "copies", ["id"]
        )
        .groupBy("set", pmod(xxhash64("id"), _shards(col("copies"))))
        .agg(sort_array(collect_list("id")).alias("ids"))
        .select("set", "ids")
    )
    id_shards = materialize(id_shards)
    for side in "ab":
        matches = matches.join(
            id_shards.toDF(f"set_{side}", f"ids_{side}"), f"set_{side}"
        )
    return (
        spread(matches, "ids_a", "ids_b")
        .withColumn("one", explode("ids_a"))
        .withColumn("other", explode("ids_b"))
        .where((col("set_a") != col("set_b")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("id_a"),
            greatest("one", "other").alias("id_b"),
            col("shared").cast("long").alias("shared"),
            "jaccard",
        )
    )
