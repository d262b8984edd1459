"""Token ids stored as Parquet list columns, in document order.

``tokens/`` has one file per shard (a range of document ids) and one row per document. ``shards/`` records each
shard's start offset in the global token stream. It is written last, so its presence marks the store as complete.
Sorted ids, small row groups and page indexes let readers fetch a few documents without decoding adjacent ones.
Lengths and offsets are stored in separate columns, so they can be read without scanning the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from trendlake.llm.batches import map_batches
from trendlake.llm.columns import text_or_empty
from trendlake.llm.token_ids import TOKEN_IDS_TYPE, encoder
from trendlake.llm.vocabularies import broadcast_vocabulary

# Broadcast the shard index up to this many shards (16 bytes each). Larger indexes use a shuffle join.
MAX_BROADCAST_SHARDS = 4_000_000

# Larger batches have a lower proportion of distinct words to encode.
_MAX_SLICE_BYTES = 8 << 20
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": TOKEN_IDS_TYPE,
    }
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet sizing and encoding options. Dictionary encoding suits vocabulary ids; offsets are always delta-encoded."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "snappy"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Documents differ widely in length, so sizes are checked every few rows, not every few thousand.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
            "compression": self.compression,
        }


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
        text: str = "text",
    ) -> None:
        """Encode each document, append ``eos_id`` and write the token ids in ascending ``doc_id`` order.

        The store must not already exist. Texts are range-partitioned in a single shuffle. Null or blank texts yield
        only ``eos_id``, and long texts are not truncated. All rows are kept: null ids sort first, and ties are
        broken by a hash of the text. Empty input produces an empty store.
        """
        definition = broadcast_vocabulary(self.spark, tokenizer_file)

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encode = encoder(definition.value).encode
            base_offset = 0
            for batch in batches:
                ids = encode(batch["text"].cast(pa.string()), eos_id)
                offsets = ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        base_offset + offsets[:-1],
                        np.diff(offsets),
                        ids,
                    ],
                    schema=_ENCODED_SCHEMA,
                )
                base_offset += offsets[-1]

        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty(text).alias("text")
        )
        sort_keys = col("doc_id"), xxhash64("text")
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        encoded = map_batches(
            sorted_texts, encode_shard, _ENCODED_SCHEMA, _MAX_SLICE_BYTES
        )
        sharded = encoded.withColumn("shard", spark_partition_id())
        sharded.write.options(**layout.writer_options()).parquet(
            f"{self.folder}/tokens"
        )

        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        shards = (
            self._tokens()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("n_documents"),
                F.sum("n_tokens").alias("n_tokens"),
            )
        )
        start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
        shards.withColumn("start", start).write.parquet(f"{self.folder}/shards")

    def shards(self) -> DataFrame:
        """Return one row per ``shard`` with its document id range, ``n_documents``, ``n_tokens`` and ``start``."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def read(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` skip row groups and pages, and pruning the ``token_ids`` column avoids nearly all I/O.
        """
        return self._with_start(self._tokens())

    def read_span(self, start: int, end: int) -> DataFrame:
        """Like ``read``, but return only the token ids in the range ``[start, end)`` of the global stream."""
        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        first_shard, last_shard = (
            self.shards().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        documents = self._with_start(
            self._tokens().where(col("shard").between(first_shard, last_shard))
        )
        slice_start = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return documents.where(length > 0).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("token_ids"),
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def _with_start(self, tokens: DataFrame) -> DataFrame:
        shard_starts = self.shards().select("shard", "start")
        joined = tokens.join(
            (
                broadcast(shard_starts)
                if shard_starts.count() <= MAX_BROADCAST_SHARDS
                else shard_starts
            ),
            "shard",
        )
        return joined.select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )
