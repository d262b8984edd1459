"""Parquet tables that support read, overwrite, append and upsert. Each table allows one writer at a time.

Rows are written once, to a staging directory in ``<table>.journal``, and the partition directories are then moved
into the table. Replaced directories are retained in ``<table>.superseded``.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.types import DataType, StructType

from trendlake import schemas
from trendlake.operators.execution import limit_scan_partition_size
from trendlake.operators.keyed import merge_rows
from trendlake.operators.sieve import split_by_bloom_filter
from trendlake.operators.unions import union_by_name
from trendlake.sources.literals import literal_rows
from trendlake.sources.scratch import cached
from trendlake.sources.storage import PARQUET_CODEC, Location, work_folder

# Date partitions as yyyy-MM-dd strings; None means the whole table.
Days = Sequence[str] | None
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


def build_day_filter(date_col: Column, days: Days) -> Column:
    """Return a predicate that matches dates in ``days``, or every row if ``days`` is None."""
    return lit(True) if days is None else date_col.cast("string").isin(list(days))


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    ``day`` is the date partition column, if any. If that column is not part of ``schema``, ``derive_day``
    computes it on write and it is hidden from readers. ``clock`` returns a timestamp column whose statistics
    (a ``Reading``) are recorded on every write, so they are available without a table scan.

    For wide tables, ``subject`` is the column that identifies the entity whose text values repeat across rows. These
    tables are written without a shuffle: each task sorts its rows by ``subject`` and writes one file per day.
    """

    layer: str
    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    day: str | None = None
    derive_day: Callable[[], Column] | None = None
    clock: Callable[[], Column] | None = None
    subject: str | None = None


class Reading(NamedTuple):
    """Statistics for a table's ``clock`` column: the non-null count and the latest value in epoch microseconds."""

    rows: int = 0
    latest: int | None = None

    @classmethod
    def combined(cls, stats: Collection[Sequence[int]]) -> "Reading":
        return cls(
            sum(count for count, _ in stats),
            max((latest for count, latest in stats if count), default=None),
        )


class Table:
    """A directory of Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self.path = path

    @property
    def partitions(self) -> dict[str, DataType]:
        return {self.spec.day: schemas.DATE} if self.spec.day else {}

    @property
    def stored_schema(self) -> StructType:
        """The declared schema followed by any partition columns that are not part of it."""
        hidden_columns = {
            name: dtype
            for name, dtype in self.partitions.items()
            if name not in self.spec.schema.names
        }
        return schemas.extend_schema(self.spec.schema, **hidden_columns)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self, days: Days = None) -> DataFrame:
        """Read the given date partitions. Return an empty DataFrame if the table does not exist."""
        df = self._stored(days)
        if days is not None and self.spec.day:
            df = df.where(build_day_filter(col(self.spec.day), days))
        return df.select(*self.spec.schema.names)

    def read_since(self, start_date: Column) -> DataFrame:
        """Read the partitions on or after ``start_date``, which must be a constant expression."""
        return (
            self._stored()
            .where(col(self.spec.day) >= start_date)
            .select(*self.spec.schema.names)
        )

    def days_of(self, df: DataFrame) -> Days:
        """Return the date partitions that ``df`` covers. Only one value per day is collected to the driver."""
        if self.spec.day is None:
            return None
        days_df = self._with_day(df).select(self.spec.day).distinct()
        return sorted(
            day for day, in days_df.select(col(self.spec.day).cast("string")).collect()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(self._clustered(df), self.path)

    def _stored(self, days: Days = None) -> DataFrame:
        """Read all stored columns. If ``days`` is given, skip file listing for all other partitions."""
        if days is None or self.spec.day is None:
            paths = [self.path] if self.exists() else []
        else:
            table_dir = Location(self.spark, self.path)
            paths = [
                f"{self.path}/{name}"
                for name in map(self._day_folder, days)
                if (table_dir / name).exists()
            ]
        return (
            self._scan(self.path, *paths)
            if paths
            else literal_rows(self.spark, self.stored_schema)
        )

    def _scan(self, base_path: str, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.stored_schema)
            .option("basePath", base_path)
            .parquet(*paths or [base_path])
        )

    def _day_folder(self, day: str) -> str:
        return f"{self.spec.day}={day}"

    def _day_folders(self, base_path: str) -> list[str]:
        """List the date partition directories in ``base_path``, or ``[""]`` if the table is not partitioned by date."""
        if self.spec.day is None:
            return [""]
        return [
            name
            for name in Location(self.spark, base_path).names()
            if name.startswith(self._day_folder(""))
        ]

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.spec.day, self.spec.derive_day())
            if self.spec.derive_day
            else df
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster narrow tables by day to avoid small files. Rebalancing splits a large day across tasks."""
        out_df = self._with_day(df.select(*self.spec.schema.names))
        return (
            out_df.hint("rebalance", col(self.spec.day))
            if self.spec.day and not self.spec.subject
            else out_df
        )

    def _sized_scans(self) -> AbstractContextManager[None]:
        return (
            limit_scan_partition_size(self.spark)
            if self.spec.subject
            else nullcontext()
        )

    def _write(self, df: DataFrame, path: str) -> None:
        if self.spec.subject:
            df = df.sortWithinPartitions(*self.partitions, self.spec.subject)
        writer = df.write.partitionBy(*self.partitions).option(
            "partitionOverwriteMode", "static"
        )
        with self._sized_scans():
            writer.parquet(path, mode="overwrite", compression=PARQUET_CODEC)

    def _read_clock(self, df: DataFrame, group_col: str) -> dict[str, Reading]:
        timestamps_df = df.select(
            col(group_col).cast("string"), unix_micros(self.spec.clock()).alias("time")
        )
        stats = (
            timestamps_df.groupBy(group_col)
            .agg(F.count("time"), F.max("time"))
            .collect()
        )
        return {partition: Reading(*values) for partition, *values in stats}

    @property
    def _journal(self) -> str:
        return f"{self.path}.journal"


class LogTable(Table):
    """An append-only table. Each load writes its own partitions, so it never modifies another load's rows."""

    @property
    def partitions(self) -> dict[str, DataType]:
        return {**super().partitions, "load_id": schemas.TEXT}

    def read_with_load_ids(self) -> DataFrame:
        return self._stored().select(*self.spec.schema.names, "load_id")

    def reading(self) -> Reading:
        """Return timestamp statistics from the load receipts, or scan the table if it was copied without them."""
        if not Location(self.spark, f"{self._journal}/receipts").exists():
            return Reading.combined(
                self._read_clock(self._stored(), self.spec.day).values()
            )
        receipts_df = self.spark.read.json(
            f"{self._journal}/receipts", "rows long, latest long"
        )
        return Reading(
            *receipts_df.agg(coalesce(F.sum("rows"), lit(0)), F.max("latest")).first()
        )

    def replace(self, df: DataFrame) -> None:
        raise TypeError(f"{self.spec.name} is append-only")

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df``. A retry with the same ``load_id`` is idempotent: it only completes the earlier attempt.

        A published file is therefore never rewritten under a new name, which would make a stream process it twice.
        """
        load_id = load_id or uuid.uuid4().hex
        if not re.fullmatch(r"[0-9A-Za-z][0-9A-Za-z_.-]*", load_id):
            raise ValueError(f"{load_id!r} cannot name a load's folders")
        staged = f"{self._journal}/{load_id}"
        receipt = Location(self.spark, f"{self._journal}/receipts/{load_id}.json")
        if not receipt.read_text():
            self._write(self._clustered(df).withColumn("load_id", lit(load_id)), staged)
            stats = (
                self._read_clock(self._scan(staged), "load_id")
                if self.spec.clock
                else {}
            )
            receipt.write_text(json.dumps(Reading.combined(stats.values())._asdict()))

        staged_dir = Location(self.spark, staged)
        table_dir = Location(self.spark, self.path)
        table_dir.make_folder()
        for day_dir in self._day_folders(staged):
            partition_dir = posixpath.join(day_dir, f"load_id={load_id}")
            if (staged_dir / partition_dir).exists():
                (staged_dir / partition_dir).move_to(table_dir / partition_dir)


@dataclass(frozen=True)
class StagedChange:
    """A full replacement of some partitions, staged in the journal but not yet committed to the table."""

    version: str
    filled: Sequence[str]
    emptied: Sequence[str]
    # Timestamp statistics for every date partition of the table after the change is committed.
    readings: dict[str, Reading]


class KeyedTable(Table):
    """A table with one row per key, updated by rewriting only the affected date partitions.

    Partitions are swapped one at a time, so a crash can leave some new, some old and one missing. Every change is
    therefore fully staged and recorded in an intent file before the table is modified, so the next writer can
    complete it. A change that fails during computation leaves the table unchanged.
    """

    @property
    def version(self) -> str:
        """The ID of the current table version. Every commit produces a new one."""
        published = self._noted_change("published")
        return published.version if published else ""

    def reading(self) -> Reading:
        """Return the timestamp statistics recorded with the latest commit."""
        return Reading.combined(self._day_readings().values())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. Existing rows remain until the new ones are fully written."""
        self.recover()
        self.rewrite(df)

    def upsert(self, batch_df: DataFrame, merge_fn: MergeFn | None = None) -> Days:
        """Upsert a batch with unique keys and return the date partitions that were written.

        By default a batch row replaces the entire existing row with the same key; pass
        ``merge_fn(existing_df, batch_df)`` for custom per-key merging. A missing table is created, and an empty
        batch writes nothing.
        """
        self.recover()
        if not self.exists():
            if self.spec.day or not batch_df.isEmpty():
                self.rewrite(batch_df)
            return None if self.exists() else []
        with self._sized_scans(), cached(batch_df):
            days = self.days_of(batch_df)
            if days == [] or (days is None and batch_df.isEmpty()):
                return []
            self.rewrite(self.merged(batch_df, days, merge_fn), days)
        return days

    def merged(
        self, batch_df: DataFrame, days: Days, merge_fn: MergeFn | None = None
    ) -> DataFrame:
        """Return the rows of the batch's ``days`` after the upsert. Wide rows with no key match skip the shuffle."""
        keys, day_col = self.spec.keys, self.spec.day
        merge_fn = merge_fn or partial(merge_rows, keys=keys)
        if not (self.spec.subject and day_col in keys):
            return merge_fn(self.read(days), batch_df)
        partition_dirs = set(self._day_folders(self.path))
        if not (
            overlapping_days := [
                day for day in days if self._day_folder(day) in partition_dirs
            ]
        ):
            return batch_df
        is_overlapping = build_day_filter(col(day_col), overlapping_days)
        updates_df = batch_df.where(is_overlapping)
        candidates_df, unmatched_df = split_by_bloom_filter(
            self.read(overlapping_days), updates_df, keys
        )
        return union_by_name(
            merge_fn(candidates_df, updates_df),
            unmatched_df,
            batch_df.where(~is_overlapping),
        )

    def exchange(self, stale_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the stored rows in ``stale_df`` and insert ``new_df``, whose rows may be in other partitions."""
        days = self.days_of(stale_df.unionByName(new_df))
        if days != []:
            self.rewrite(
                self.read(days)
                .join(stale_df, list(self.spec.keys), "left_anti")
                .unionByName(new_df),
                days,
            )

    def rewrite(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the partitions in ``days`` with ``df``, which may be derived from the table itself."""
        with self.changing(df, days):
            pass

    @contextmanager
    def changing(self, df: DataFrame, days: Days) -> Iterator[StagedChange]:
        """Stage ``df`` as the new content of ``days``, and commit it if the ``with`` block succeeds.

        Inside the block the table still returns the old data; use ``staged_rows`` to read the new rows.
        """
        if self._noted_change("intent"):
            raise RuntimeError(
                f"{self.path} is half written; recover it before computing changes from it"
            )
        with work_folder(self.spark, self._journal, keep_on_error=True) as staged_path:
            self._write(
                self._clustered(df if self.spec.day else df.hint("rebalance")),
                staged_path,
            )
            change = self._describe(staged_path, days)
            yield change
            self._note("intent", change)
            self._publish(change)
            self._conclude(change)

    def staged_rows(self, change: StagedChange) -> DataFrame:
        return self._scan(f"{self._journal}/{change.version}").select(
            *self.spec.schema.names
        )

    def recover(self) -> None:
        """Complete a previous writer's interrupted commit, if any."""
        if change := self._noted_change("intent"):
            self._publish(change)
            self._conclude(change)

    def _describe(self, staged_path: str, days: Days) -> StagedChange:
        written = self._day_folders(staged_path)
        replace_all = days is None or self.spec.day is None
        replaced = (
            self._day_folders(self.path) if replace_all else map(self._day_folder, days)
        )
        stats = {}
        if self.spec.clock:
            retained = (
                {}
                if replace_all
                else {
                    day: val
                    for day, val in self._day_readings().items()
                    if day not in days
                }
            )
            stats = retained | self._read_clock(self._scan(staged_path), self.spec.day)
        return StagedChange(
            posixpath.basename(staged_path),
            written,
            sorted(set(replaced) - set(written)),
            stats,
        )

    def _publish(self, change: StagedChange) -> None:
        """Swap the staged partitions into the table. Those no longer in the journal have already been moved."""
        table_dir, staged_dir, superseded_dir = (
            Location(self.spark, path)
            for path in (
                self.path,
                f"{self._journal}/{change.version}",
                f"{self.path}.superseded/{change.version}",
            )
        )
        for name in (*change.emptied, *change.filled):
            target = table_dir / name
            source = staged_dir / name
            is_pending = source.exists()
            if (is_pending or name in change.emptied) and target.exists():
                target.move_to(superseded_dir / name)
            if is_pending:
                source.move_to(target)

    def _conclude(self, change: StagedChange) -> None:
        self._note("published", change)
        self._note("intent", None)
        self.spark.catalog.refreshByPath(self.path)

    def _day_readings(self) -> dict[str, Reading]:
        """Return timestamp statistics by day. A table copied without its journal is scanned until its next commit."""
        if not self.exists():
            return {}
        published = self._noted_change("published")
        return (
            published.readings
            if published
            else self._read_clock(self._stored(), self.spec.day)
        )

    def _note(self, name: str, change: StagedChange | None) -> None:
        Location(self.spark, f"{self._journal}/{name}").write_text(
            f"{json.dumps(asdict(change))}\n" if change else ""
        )

    def _noted_change(self, name: str) -> StagedChange | None:
        """Read a journal entry. An entry without a trailing newline was truncated by a crash and is ignored."""
        text = Location(self.spark, f"{self._journal}/{name}").read_text()
        return StagedChange(**json.loads(text)) if text.endswith("\n") else None
