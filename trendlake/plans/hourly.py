"""The hourly pipeline: ingest, raw load and refresh, run in order as one Spark application."""

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from trendlake import schemas
from trendlake.concurrency import run_concurrently
from trendlake.functions.times import instant_literal
from trendlake.plans import ingestion, refresh
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.literals import literal_rows

log = logging.getLogger(__name__)

# Stage statuses. FAILED means the data is unusable; CRASHED means the stage raised an exception.
SUCCEEDED = "succeeded"
FAILED = "failed"
CRASHED = "crashed"
SKIPPED = "skipped"


class StageResult(Protocol):
    """The result of a stage that can fail. Its string representation provides the details."""

    @property
    def ok(self) -> bool: ...


class StageOutcome(NamedTuple):
    stage: str
    status: str
    detail: str


def run_hourly(
    lake: Lakehouse,
    staging_root: str,
    trending_pulls: DataFrame,
    category_pulls: DataFrame,
    now: datetime,
    reload_all: bool = False,
) -> list[StageOutcome]:
    """Run the stages until one fails, then record stage outcomes and table row counts in the audit layer.

    Only new or modified staged files are loaded, unless ``reload_all`` is set.
    """
    run_id = uuid.uuid4().hex
    stages = {
        "ingest": lambda: ingestion.ingest_pulls(
            trending_pulls, category_pulls, staging_root
        ),
        "load": lambda: ingestion.load_staging(
            lake, staging_root, now, only_new=not reload_all
        ),
        "refresh": lambda: refresh.publish_tables(lake),
        "quality": lambda: refresh.check_lakehouse(lake, now, run_id=run_id),
    }
    outcomes: list[StageOutcome] = []
    audit_records = []
    for name, stage in stages.items():
        started_at = datetime.now(timezone.utc)
        if all(outcome.status == SUCCEEDED for outcome in outcomes):
            outcomes.append(_run_stage(name, stage))
        else:
            outcomes.append(StageOutcome(name, SKIPPED, "an earlier stage failed"))
        log.info("%s %s: %s", *outcomes[-1])
        run_at, *stage_times = map(
            instant_literal, (now, started_at, datetime.now(timezone.utc))
        )
        audit_records.append((run_at, *outcomes[-1], *stage_times))

    run_concurrently(
        lake.spark,
        lambda: lake.stage_outcomes.append(
            literal_rows(lake.spark, schemas.STAGE_OUTCOMES, audit_records), run_id
        ),
        # Counting a table that crashed a stage may also raise, and that must not mask the stage outcomes.
        lambda: _run_stage(
            "sizes", lambda: lake.table_sizes.append(_table_sizes(lake, now), run_id)
        ),
    )
    return outcomes


def _table_sizes(lake: Lakehouse, now: datetime) -> DataFrame:
    """Return the row count of each table, reading only the file footers."""
    counts = [
        table.read().agg(instant_literal(now), lit(table.spec.name), count("*"))
        for table in lake.layered()
    ]
    return reduce(DataFrame.union, counts).toDF(*schemas.TABLE_SIZES.names)


def _run_stage(name: str, stage: Callable[[], StageResult | None]) -> StageOutcome:
    try:
        result = stage()
    except Exception as error:
        log.exception("stage %s crashed", name)
        return StageOutcome(name, CRASHED, f"{type(error).__name__}: {error}")
    if result is None:
        return StageOutcome(name, SUCCEEDED, "done")
    return StageOutcome(name, SUCCEEDED if result.ok else FAILED, str(result))
