"""A lookup join that handles skew by salting hot keys, without relying on the session's skew settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Target number of rows in each shard of a hot key.
ROWS_PER_SHARD = 10_000
# Caps both the number of salted keys and the shards per key. This bounds the broadcast size while still
# limiting any one key's rows in a task to about 1/10,000 of the input.
MAX_SPLITS = 10_000


def join_splitting_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str | Column],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table that is unique on ``keys``, salting hot keys.

    The lookup's ``count_col`` column holds the row count of each key. Rows with a hot key are salted by a hash of
    ``salt_cols``, and the lookup row is replicated to every shard. ``lookup`` is read twice, so materialize it;
    Spark then also knows its size, and salting is skipped if it is small enough to broadcast.
    """
    if _is_under_broadcast_threshold(lookup):
        return df.join(lookup, list(keys), how)
    required_shards = least(ceil(col(count_col) / rows_per_shard), lit(MAX_SPLITS))
    key_hash = xxhash64(*keys)
    hot_keys = (
        lookup.where(required_shards > 1)
        .groupBy(key_hash.alias("_key_hash"))
        .agg(F.min(required_shards).alias("_shards"))
        .orderBy(desc("_shards"), "_key_hash")
        .limit(MAX_SPLITS)
    )

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        joined = side.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")
        return joined.withColumn("_shard", shard).drop("_key_hash", "_shards")

    num_shards = coalesce("_shards", lit(1))
    salted = with_shard(df, pmod(xxhash64(*salt_cols), num_shards))
    replicated = with_shard(lookup, explode(sequence(lit(0), num_shards - 1)))
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def _is_under_broadcast_threshold(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
