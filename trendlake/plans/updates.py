"""Incremental mart updates that read only the changed day partitions of the fact table.

The channel mart spans all days, so it is updated from totals per channel, region, video and category. Each update
stores only a delta to those totals, adding the new rows and subtracting the old ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import DecimalType

from trendlake.concurrency import run_concurrently
from trendlake.plans import refresh
from trendlake.schemas import DAY, FACT_KEY, LONG, TEXT, record
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.storage import Location
from trendlake.sources.tables import Days, KeyedTable, TableSpec
from trendlake.warehouse import marts
from trendlake.warehouse.marts import CHANNEL_KEY

_VIDEO_KEY = (*CHANNEL_KEY, "video_id", "category_id")
_REGION_DAY = ("region", DAY)
# Decimal sums are exactly reversible; doubles would accumulate rounding error with every update.
_EXACT_RATE = DecimalType(38, 17)

VIDEO_TOTALS = TableSpec(
    "state",
    "video_totals",
    record(
        **dict.fromkeys(_VIDEO_KEY, TEXT), days=LONG, views=LONG, engagement=_EXACT_RATE
    ),
    _VIDEO_KEY,
)

# Compact deltas into the base totals once this many accumulate (daily, for hourly updates).
MOST_DIFFERENCES = 24


class RunningTotals:
    """A base snapshot of ``VIDEO_TOTALS`` at one fact table version, plus a delta for each later version.

    A manifest lists the versions in order. Every prefix of that list is a consistent state, so a delta from an
    update that failed before publishing the fact table is ignored.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self._spark = lake.spark
        self._base = lake.keyed(VIDEO_TOTALS)
        self._differences = f"{self._base.path}.differences"
        self._note = Location(lake.spark, f"{self._base.path}.fact_version")

    def history(self, version: str) -> list[str]:
        """Return the manifest's versions up to and including ``version``, or an empty list if it is not listed."""
        versions = self._note.read_text().split("\n")
        return versions[: versions.index(version) + 1] if version in versions else []

    def terms(self, version: str) -> DataFrame:
        """Return the base and delta rows that sum to the totals for a version in the manifest."""
        return self._read(
            self._base.path,
            *(
                f"{self._differences}/{delta_version}"
                for delta_version in self.history(version)[1:]
            ),
        )

    def restart(self, contributions: DataFrame, version: str) -> None:
        """Sum ``contributions`` into a new base snapshot at ``version``. A crash midway leaves the manifest empty."""
        self._note.write_text("")
        self._base.replace(_aggregate_video_totals(contributions))
        deltas_dir = Location(self._spark, self._differences)
        if deltas_dir.exists():
            deltas_dir.move_to(
                Location(
                    self._spark,
                    f"{self._base.path}.superseded/{self._base.version}.differences",
                )
            )
        self._note.write_text(version)

    def add(
        self, contributions: DataFrame, previous_version: str, version: str
    ) -> DataFrame:
        """Write and return summed ``contributions`` as the delta from the recorded ``previous_version`` to ``version``."""
        path = f"{self._differences}/{version}"
        _summed(contributions).write.parquet(path)
        self._note.write_text("\n".join([*self.history(previous_version), version]))
        return self._read(path)

    def _read(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(VIDEO_TOTALS.schema).parquet(*paths)


def prepare_updates(lake: Lakehouse) -> None:
    """Build any missing or stale state that ``update_fact_and_marts`` needs.

    Scans the fact table once if another writer has modified it.
    """
    for table in lake.published():
        table.recover()
    if not all(mart.exists() for mart in lake.marts()):
        refresh.rebuild_marts(lake)
    totals = RunningTotals(lake)
    version = lake.fact.version
    if not version or not totals.history(version):
        totals.restart(_contributions(lake.fact.read(), 1), version)
    elif len(totals.history(version)) > MOST_DIFFERENCES:
        totals.restart(totals.terms(version), version)


def update_fact_and_marts(
    lake: Lakehouse, rows: DataFrame, days: Days, changed_keys: DataFrame
) -> None:
    """Overwrite the fact table's ``days`` partitions with ``rows``, and update the marts for ``changed_keys``.

    A replaced row may have belonged to a different channel, which only the old fact table records. The marts are
    therefore updated from the staged change and the fact table is published last, so a run that fails at any
    point is safe to retry.
    """
    prepare_updates(lake)
    with lake.fact.changing(rows, days) as change:
        staged_rows = lake.fact.staged_rows(change)
        old, new = (
            fact.join(changed_keys, list(FACT_KEY), "left_semi")
            for fact in (lake.fact.read(days), staged_rows)
        )
        region_days = changed_keys.select(*_REGION_DAY).distinct()
        daily_rows = staged_rows.join(region_days, list(_REGION_DAY), "left_semi")
        category_rows = marts.category_analytics(daily_rows, lake.dimension.read())
        run_concurrently(
            lake.spark,
            lambda: _patch_mart(
                lake.trending_mart, region_days, marts.trending_analytics(daily_rows)
            ),
            lambda: _patch_mart(lake.category_mart, region_days, category_rows),
            lambda: _patch_channel_mart(
                lake,
                _contributions(old, -1).unionByName(_contributions(new, 1)),
                change.version,
            ),
        )


def _contributions(fact: DataFrame, sign: int) -> DataFrame:
    return fact.where(col("channel_title").isNotNull()).select(
        *_VIDEO_KEY,
        lit(sign).cast("long").alias("days"),
        (sign * col("views")).alias("views"),
        (sign * col("engagement_rate")).cast(_EXACT_RATE).alias("engagement"),
    )


def _summed(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(*_VIDEO_KEY).agg(
        *(F.sum(name).alias(name) for name in ("days", "views", "engagement"))
    )


def _aggregate_video_totals(contributions: DataFrame) -> DataFrame:
    return _summed(contributions).where(col("days") > 0)


def _patch_mart(mart: KeyedTable, affected_keys: DataFrame, fresh: DataFrame) -> None:
    mart.rewrite(_replace_affected_rows(mart.read(), affected_keys, fresh))


def _patch_channel_mart(
    lake: Lakehouse, contributions: DataFrame, fact_version: str
) -> None:
    """Recompute totals for the affected channels. Other channels keep their totals but may change rank."""
    totals = RunningTotals(lake)
    channels = (
        totals.add(contributions, lake.fact.version, fact_version)
        .select(*CHANNEL_KEY)
        .distinct()
    )
    videos = _aggregate_video_totals(
        totals.terms(fact_version).join(channels, list(CHANNEL_KEY), "left_semi")
    )
    metrics = marts.channel_views(
        videos,
        count_distinct("video_id").alias("total_videos"),
        (F.sum("engagement").cast("double") / F.sum("days")).alias(
            "avg_engagement_rate"
        ),
    )
    category_lists = marts.build_channel_category_lists(
        marts.get_distinct_channel_categories(videos, lake.dimension.read())
    )
    updated_rows = marts.with_channel_categories(metrics, category_lists)
    unranked = _replace_affected_rows(
        lake.channel_mart.read().drop("rank_in_region"), channels, updated_rows
    )
    lake.channel_mart.rewrite(marts.rank_in_region(unranked))


def _replace_affected_rows(
    mart: DataFrame, affected_keys: DataFrame, fresh: DataFrame
) -> DataFrame:
    """Replace the ``mart`` rows matching ``affected_keys`` with ``fresh``, dropping keys that have no replacement."""
    return mart.join(affected_keys, affected_keys.columns, "left_anti").unionByName(
        fresh
    )
