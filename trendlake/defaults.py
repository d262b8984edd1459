"""Default timestamps and cutoff dates for the named queries.

These are fixed rather than read from the system clock so that query results are reproducible.
"""

from datetime import date, datetime, timezone

# Load timestamp for staged files, and the reference time for freshness checks.
LOAD_TIME = datetime(2024, 2, 19, tzinfo=timezone.utc)
AS_OF = datetime(2024, 2, 12, tzinfo=timezone.utc)

# Timestamps of previous incremental runs. Each run processed only the data loaded by that time.
PREVIOUS_MERGE_TIMES = (
    datetime(2024, 1, 15, 12, tzinfo=timezone.utc),
    datetime(2024, 1, 29, 12, tzinfo=timezone.utc),
)
PREVIOUS_REFRESH_TIME = datetime(2024, 1, 29, 12, tzinfo=timezone.utc)
PREVIOUS_MART_BUILD_TIME = datetime(2024, 2, 11, tzinfo=timezone.utc)

# Run times of the scheduled job. Each run processes the previous day's pulls.
DAILY_RUN_TIMES = tuple(
    datetime(2024, 2, day, tzinfo=timezone.utc) for day in range(16, 20)
)
# Load time range to roll back (start inclusive, end exclusive).
BAD_LOAD_TIMES = (
    datetime(2024, 1, 8, 12, tzinfo=timezone.utc),
    datetime(2024, 1, 10, 12, tzinfo=timezone.utc),
)

# Train/test cutoff: models are scored from this day onward and trained only on labels known before it.
FIRST_SCORED_DAY = date(2024, 1, 29)
