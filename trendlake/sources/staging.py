"""Staging area I/O: one file per API response or historical export, written and scanned by the executors."""

from functools import partial, reduce
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    timestamp_millis,
    try_element_at,
    xxhash64,
)

from trendlake import schemas
from trendlake.operators.execution import size_limited, spread
from trendlake.schemas import STAGING_FOLDERS
from trendlake.sources import file_tasks
from trendlake.sources.literals import literal_rows
from trendlake.sources.scratch import materialize
from trendlake.sources.storage import UNLIMITED_FILE_AGE, Location

cloudpickle.register_pickle_by_value(file_tasks)

FILES_PER_BATCH = 100_000
CHUNK_BYTES = 8 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
_LISTING = schemas.record(path=schemas.TEXT, size=schemas.LONG, modified=schemas.LONG)
_CHUNK_COLUMNS = {
    "header": "binary",
    "start": "long",
    "end": "long",
    "content": "binary",
    "fault": "string",
}

# Map Arrow file system options to the equivalent Hadoop config keys.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
_AZURE_SETTINGS = {"account_key": "account.key"}


def open_store(spark: SparkSession, uri: str) -> file_tasks.Store:
    """Build a ``Store`` for ``uri`` with the endpoint and credentials from the cluster's Hadoop configuration.

    Per-bucket and per-account settings override global ones. If none are set, the machine's identity is used.
    """
    url = urlsplit(uri)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if url.scheme in ("s3", "s3a"):
        settings, key_templates = _S3_SETTINGS, (
            f"fs.s3a.bucket.{url.hostname}.{{}}",
            "fs.s3a.{}",
        )
    elif url.scheme in ("abfs", "abfss"):
        settings, key_templates = _AZURE_SETTINGS, (
            f"fs.azure.{{}}.{url.hostname}",
            "fs.azure.{}",
        )
    else:
        return file_tasks.Store(uri, {})

    def get_setting(name: str) -> str | None:
        keys = [template.format(name) for template in key_templates]
        return next(
            filter(
                None,
                (spark.conf.get(key, None) or hadoop_conf.get(key) for key in keys),
            ),
            None,
        )

    return file_tasks.Store(
        uri,
        {
            option: value
            for option, name in settings.items()
            if (value := get_setting(name))
        },
    )


def land_files(files_df: DataFrame, root: str) -> DataFrame:
    """Eagerly write each row's ``content`` to its ``path`` under ``root`` and return the rows without ``content``.

    Paths come from input data, so ``..`` segments are percent-encoded to prevent path traversal.
    """
    sanitized_df = files_df.withColumn(
        "path", regexp_replace("path", r"(?<![^/])\.\.(?![^/])", "%2E%2E")
    )
    write_batches = partial(file_tasks.write_files, _store(files_df.sparkSession, root))
    with size_limited(
        files_df.sparkSession, _ARROW_BATCH_BYTES, file_tasks.BATCH_BYTES
    ):
        return materialize(
            spread(sanitized_df, "path").mapInArrow(
                write_batches, sanitized_df.drop("content").schema
            )
        )


def list_staging(spark: SparkSession, root: str) -> DataFrame:
    """List the ``dataset``, ``path``, ``size`` and ``modified_at`` of every staged file, including empty files.

    The top two levels (region and date) are listed first. The resulting folders are then listed recursively
    in parallel, so no single process holds the full listing.
    """
    store = _store(spark, root)
    list_children = partial(file_tasks.list_folders, store, False)
    list_recursively = partial(file_tasks.list_folders, store, True)
    datasets_df = literal_rows(
        spark, _LISTING, [(folder, None, None) for folder in STAGING_FOLDERS.values()]
    )
    date_folders_df = datasets_df.mapInArrow(
        lambda entries: list_children(list_children(entries)), _LISTING
    )
    files_df = spread(date_folders_df, "path").mapInArrow(list_recursively, _LISTING)
    return _as_listing(files_df, col("path"), col("size"), timestamp_millis("modified"))


def fetch_files(
    listing_df: DataFrame,
    root: str,
    should_read: Column,
    is_export: Column,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``content``, or a read error in ``fault``, for files matching ``should_read``. Others are not opened.

    A CSV export over ``piece_bytes`` is split into one row per chunk. Each includes the header and is read
    independently.
    """
    store = _store(listing_df.sparkSession, root)
    df = listing_df.withColumns(
        {
            "wanted": should_read,
            "cut": should_read & is_export & (col("size") > piece_bytes),
            **{
                name: lit(None).cast(data_type)
                for name, data_type in _CHUNK_COLUMNS.items()
            },
        }
    )
    planned_df = df.mapInArrow(
        partial(file_tasks.plan_pieces, store, piece_bytes), df.schema
    )
    chunks_df = spread(planned_df, "path", "start").mapInArrow(
        partial(file_tasks.read_pieces, store), df.schema
    )
    return chunks_df.select(*listing_df.columns, "content", "fault")


def repartition_packed_files(
    df: DataFrame, is_export: Column | None = None, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Repartition files with inline ``content``, splitting large exports into chunks as ``fetch_files`` does.

    Only exports that need splitting are sent to Python workers.
    """
    if is_export is None:
        return spread(df, "path")
    is_large = (is_export & (length("content") > piece_bytes)).eqNullSafe(True)
    split_df = df.where(is_large).mapInArrow(
        partial(file_tasks.cut_contents, piece_bytes), df.schema
    )
    chunks_df = df.where(~is_large).unionByName(split_df)
    return spread(
        chunks_df.withColumn("piece", xxhash64("content")), "path", "piece"
    ).select(*df.columns)


def watch_staging(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream newly staged files with the ``list_staging`` schema. Spark skips empty and hidden files.

    By default, Spark launches a listing task for every file in a batch, which takes far longer than loading
    the file. Unless already configured, this limits the session's listing parallelism to one task per core.
    """
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)

    def stream_folder(folder: str) -> DataFrame:
        location = Location(spark, f"{root}/{folder}")
        location.make_folder()
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxFilesPerTrigger": files_per_batch,
        }
        files_df = spark.readStream.load(
            f"{root}/{folder}", "binaryFile", _BINARY_FILE, **options
        )
        path = concat(
            lit(folder), substr(col("path"), lit(len(location.qualified) + 1))
        )
        return _as_listing(files_df, path, col("length"), col("modificationTime"))

    return reduce(DataFrame.unionByName, map(stream_folder, STAGING_FOLDERS.values()))


def _store(spark: SparkSession, root: str) -> file_tasks.Store:
    return open_store(spark, Location(spark, root).uri)


def _as_listing(
    files_df: DataFrame, path: Column, size: Column, modified_at: Column
) -> DataFrame:
    map_args = [
        lit(value)
        for dataset, folder in STAGING_FOLDERS.items()
        for value in (folder, dataset)
    ]
    dataset = try_element_at(create_map(*map_args), substring_index(path, "/", 1))
    return files_df.select(dataset, path, size, modified_at).toDF(
        "dataset", "path", "size", "modified_at"
    )
