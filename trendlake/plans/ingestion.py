"""Ingestion jobs: land pulls in staging, and load staged files into the raw logs."""

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from trendlake.concurrency import run_concurrently
from trendlake.functions.times import instant_literal
from trendlake.ingest import files, pulls
from trendlake.operators.days import split_partitions_for_sort
from trendlake.schemas import CATEGORIES, FILE_REPORT, STATISTICS
from trendlake.sources.inputs import RawLogs
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.scratch import materialized, scratch_scope
from trendlake.sources.staging import CHUNK_BYTES, fetch_files, land_files, list_staging


class IngestResult(NamedTuple):
    """Successful and total per-region pull attempts. One success is enough for the run to continue."""

    succeeded: int
    attempts: int

    @property
    def ok(self) -> bool:
        return self.succeeded > 0

    def __str__(self) -> str:
        return f"{self.succeeded} of {self.attempts} attempts succeeded"


class DatasetLoadStats(NamedTuple):
    """File and row counts for one dataset in a load."""

    loaded_files: int = 0
    failed_files: int = 0
    ignored_files: int = 0
    rows: int = 0

    def __str__(self) -> str:
        skipped = f"{self.failed_files} failed, {self.ignored_files} ignored"
        return f"{self.rows} rows from {self.loaded_files} files ({skipped})"


@dataclass(frozen=True)
class LoadResult:
    """The outcome of one load."""

    lake: Lakehouse
    load_id: str
    tallies: dict[str, DatasetLoadStats]

    @property
    def ok(self) -> bool:
        """Whether at least one file was loaded. Some malformed files are expected and tolerated."""
        return any(stats.loaded_files for stats in self.tallies.values())

    @property
    def files(self) -> DataFrame:
        """The status of each file in this load."""
        reports = self.lake.loaded_files.read_with_load_ids()
        return reports.where(col("load_id") == self.load_id).select(*FILE_REPORT.names)

    def __str__(self) -> str:
        return "; ".join(
            f"{dataset}: {stats}" for dataset, stats in self.tallies.items()
        )


def land_staging(
    trending_pulls: DataFrame, category_pulls: DataFrame, staging_root: str
) -> DataFrame:
    """Write the successful pulls to staging and return the file listing. Reruns are idempotent."""
    return land_files(
        pulls.build_staged_documents(trending_pulls, category_pulls), staging_root
    )


def ingest_pulls(
    trending_pulls: DataFrame, category_pulls: DataFrame, staging_root: str
) -> IngestResult:
    """Land the pulls in staging and count the successful and total attempts."""
    with scratch_scope(trending_pulls.sparkSession):
        land_staging(trending_pulls, category_pulls, staging_root)
    attempts = pulls.get_attempt_outcomes(trending_pulls, category_pulls)
    return IngestResult(
        *attempts.agg(count_if(col("outcome") == pulls.SUCCEEDED), F.count("*")).first()
    )


def load_staging(
    lake: Lakehouse, staging_root: str, load_time: datetime, only_new: bool = False
) -> LoadResult:
    """Load staged files into the raw logs. With ``only_new``, skip files already processed by a completed load."""
    listing = list_staging(lake.spark, staging_root)
    pending_files = filter_unloaded_files(lake, listing) if only_new else listing
    return load_listed_files(
        lake, pending_files, staging_root, instant_literal(load_time)
    )


def filter_unloaded_files(lake: Lakehouse, listing: DataFrame) -> DataFrame:
    """Return the listed files that are new or have been modified since they were last loaded."""
    return listing.join(lake.loaded_files.read(), ["path", "modified_at"], "left_anti")


def load_listed_files(
    lake: Lakehouse,
    listing: DataFrame,
    staging_root: str,
    loaded_at: Column,
    load_id: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> LoadResult:
    """Run ``load_files`` on listed staging files. They are routed by name first, so ignored files are never opened."""
    staged = fetch_files(
        listing,
        staging_root,
        files.is_loadable(),
        files.is_kind(files.HISTORY_EXPORT),
        chunk_bytes,
    )
    return load_files(lake, staged, loaded_at, load_id)


def load_files(
    lake: Lakehouse, staged: DataFrame, loaded_at: Column, load_id: str | None = None
) -> LoadResult:
    """Append the rows of ``staged`` files to the raw logs, and quarantine malformed files.

    Tables with no new rows are left untouched. Retrying a load with the same ``load_id`` is idempotent.
    The file report is written last, so it lists only completed loads.
    """
    load_id = load_id or uuid.uuid4().hex
    with materialized(files.parse_files(staged, loaded_at), large_rows=True) as parsed:
        summary = {
            dataset: DatasetLoadStats(*counts)
            for dataset, *counts in files.summarize_load(parsed).collect()
        }
        stats = {
            dataset: summary.get(dataset, DatasetLoadStats())
            for dataset in (STATISTICS, CATEGORIES)
        }
        outputs = [
            (lake.raw_statistics, files.normalize_statistics, stats[STATISTICS].rows),
            (lake.raw_categories, files.normalize_categories, stats[CATEGORIES].rows),
            (
                lake.quarantined_files,
                files.quarantine_files,
                sum(s.failed_files for s in stats.values()),
            ),
        ]
        appends = [
            partial(table.append, transform(parsed), load_id)
            for table, transform, count in outputs
            if count
        ]
        run_concurrently(lake.spark, *appends)
        if summary:
            lake.loaded_files.append(files.aggregate_file_statuses(parsed), load_id)
    return LoadResult(lake, load_id, stats)


def import_raw_logs(lake: Lakehouse, logs: RawLogs) -> None:
    """Import externally collected raw logs, preserving their load timestamps."""
    run_concurrently(
        lake.spark,
        lambda: lake.raw_statistics.append(
            split_partitions_for_sort(logs.statistics, lake.raw_statistics.spec.subject)
        ),
        lambda: lake.raw_categories.append(logs.categories),
    )
