"""Near-duplicate document clustering with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from trendlake.llm.batches import make_row_udf
from trendlake.llm.columns import (
    DOCUMENT_KEY,
    document_key_columns,
    restore,
    alias_by_position,
    text_or_empty,
)
from trendlake.llm.gray_index import find_spanning_edges
from trendlake.operators.graph import connected_components
from trendlake.operators.joins import join_splitting_hot_keys
from trendlake.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if more than half of the shingle hashes have it set. Words are split on ASCII whitespace, with A-Z
    lower-cased. A text with fewer than ``shingle_words`` words is a single shingle; one with no words hashes to zero.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in the cluster) for each row.

    Clusters are the connected components formed by linking fingerprints within Hamming distance ``max_distance``.
    Null and blank texts all have fingerprint zero. Rows with null or duplicate ids are clustered like any other,
    and ``component_id`` is null if every id in the cluster is null.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words, text)
    clusters = _cluster_fingerprints(fingerprints, max_distance).select(
        "fingerprint", "copies", "component_id"
    )
    members = join_splitting_hot_keys(
        fingerprints, materialize(clusters), ["fingerprint"], "copies", DOCUMENT_KEY
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, unchanged; see ``cluster_near_duplicates``.

    Null ids sort last, ties are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    clusters = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words, text), max_distance
    )
    representatives = materialize(
        clusters.where(col("first") == col("leader")).select("leader.*")
    )
    rows = alias_by_position(documents, **document_key_columns(text)).dropDuplicates(
        DOCUMENT_KEY
    )
    return restore(rows.join(representatives, DOCUMENT_KEY, "left_semi"), documents)


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, text: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_row_udf(
        documents.sparkSession,
        partial(fingerprint, shingle_words=shingle_words),
        pa.int64(),
    )
    columns = {
        **document_key_columns(text),
        "fingerprint": fingerprint_udf(text_or_empty(text)),
    }
    return materialize(documents.withColumns(columns).select("doc_id", *columns))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each distinct fingerprint to a cluster.

    Each row has the fingerprint's row count (``copies``), its ``first`` document, the cluster representative
    (``leader``) and ``component_id``. Fingerprints are deduplicated before the search, so each is indexed once.
    """
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            count("*").alias("copies"),
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first"),
        )
    )
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(distinct_fingerprints, "fingerprint")
    )
    representatives = materialize(
        components.groupBy("component").agg(
            count("*").alias("size"), F.min("first").alias("leader")
        )
    )
    assignments = join_splitting_hot_keys(
        components, representatives, ["component"], "size", ["fingerprint"]
    )
    return (
        distinct_fingerprints.join(
            assignments.select("fingerprint", "leader"), "fingerprint", "left"
        )
        .withColumn("leader", coalesce("leader", "first"))
        .withColumn("component_id", col("leader.doc_id"))
    )
