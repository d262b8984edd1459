"""Fault injection for recovery drills: crash a refresh mid-write to verify that a restart recovers."""

from dataclasses import replace

from trendlake.plans import refresh
from trendlake.sources.inputs import RawLogs
from trendlake.sources.lakehouse import Lakehouse
from trendlake.sources.tables import KeyedTable, StagedChange


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class PartialWriteTable(KeyedTable):
    """A table that crashes after publishing only the most recent half of a change's day partitions."""

    def _publish(self, change: StagedChange) -> None:
        super()._publish(
            replace(change, filled=change.filled[len(change.filled) // 2 :])
        )
        raise SimulatedCrash


def interrupt_refresh(lake: Lakehouse, raw_logs: RawLogs | None = None) -> bool:
    """Start a refresh and abort before the marts, leaving the fact table half written if it had rows to merge."""
    faulty_lake = Lakehouse(lake.spark, lake.root)
    faulty_lake.fact = PartialWriteTable(lake.spark, lake.fact.spec, lake.fact.path)
    try:
        refresh.curate_tables(faulty_lake, raw_logs)
    except SimulatedCrash:
        return True
    return False
