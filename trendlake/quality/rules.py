"""Evaluate data quality rules using shared table scans. A failing or invalid rule does not block the others."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType

from trendlake import schemas
from trendlake.concurrency import run_concurrently
from trendlake.functions.times import SECONDS_PER_HOUR, epoch_micros
from trendlake.quality.checks import MAX_NULL_PERCENT

log = logging.getLogger(__name__)

PASS = "pass"
FAIL = "fail"
ERROR = "error"

# Rules on the same metric share an aggregate. Tables with more aggregates than this limit need multiple scans.
AGGREGATES_PER_SCAN = 250

_RULE_COLUMNS = ("rule_name", "table_name", "column_name", "check_type")
_RESULT = schemas.record(
    **dict.fromkeys(_RULE_COLUMNS, schemas.TEXT),
    status=schemas.TEXT,
    observed=schemas.DOUBLE,
)


class Rule(NamedTuple):
    """A data quality check on a single table. Bounds are inclusive and ``threshold`` is a percentage."""

    rule_name: str
    table_name: str
    column_name: str | None
    check_type: str
    min_value: int | None = None
    max_value: int | None = None
    threshold: float | None = None


class InvalidRuleError(Exception):
    """Raised when a rule cannot be applied to its table."""


class Measurement(NamedTuple):
    """A rule's SQL aggregate expression and the inclusive bounds its result must satisfy."""

    aggregate: str
    low: float | None = None
    high: float | None = None
    null_passes: bool = True

    def passes(self, observed: float | None) -> bool:
        if observed is None:
            return self.null_passes
        return (self.low is None or observed >= self.low) and (
            self.high is None or observed <= self.high
        )


CheckType = Callable[[Rule, DataFrame], Measurement]


def _quoted_column(rule: Rule, table: DataFrame) -> str:
    if rule.column_name not in table.columns:
        raise InvalidRuleError(f"no column {rule.column_name!r}")
    return "`{}`".format(rule.column_name.replace("`", "``"))


def row_count(rule: Rule, _: DataFrame) -> Measurement:
    return Measurement("count(*)", rule.min_value, rule.max_value)


def not_null(rule: Rule, table: DataFrame) -> Measurement:
    return Measurement(f"count_if({_quoted_column(rule, table)} IS NULL)", high=0)


def null_percentage(rule: Rule, table: DataFrame) -> Measurement:
    null_pct_sql = f"try_divide({not_null(rule, table).aggregate} * 100.0D, count(*))"
    return Measurement(
        null_pct_sql,
        high=MAX_NULL_PERCENT if rule.threshold is None else rule.threshold,
    )


def value_range(rule: Rule, table: DataFrame) -> Measurement:
    column = _quoted_column(rule, table)
    if not isinstance(table.schema[rule.column_name].dataType, NumericType):
        raise InvalidRuleError(f"column {rule.column_name!r} is not numeric")
    low, high = (
        "NULL" if bound is None else f"{bound:+}"
        for bound in (rule.min_value, rule.max_value)
    )
    return Measurement(f"count_if({column} < {low} OR {column} > {high})", high=0)


def has_timestamp(_rule: Rule, _summary: DataFrame) -> Measurement:
    """Require at least one parseable timestamp. Applies to the output of ``timestamp_summary``."""
    return Measurement("sum(readable)", low=1, null_passes=False)


def freshness(as_of: datetime) -> CheckType:
    """Build a check that ``latest`` in a ``timestamp_summary`` is at most ``max_value`` hours before ``as_of``."""

    def measure_age(rule: Rule, _: DataFrame) -> Measurement:
        age_hours_sql = (
            f"({epoch_micros(as_of)} - unix_micros(max(latest))) / {SECONDS_PER_HOUR}e6"
        )
        return Measurement(age_hours_sql, high=rule.max_value, null_passes=False)

    return measure_age


# Check types that need no reference time, keyed by the ``check_type`` value used in rule tables.
CHECK_TYPES: Mapping[str, CheckType] = {
    "row_count": row_count,
    "not_null": not_null,
    "null_percentage": null_percentage,
    "value_range": value_range,
}


def read_rules(table: DataFrame) -> list[Rule]:
    """Collect a table of ``Rule`` rows to the driver, since rules are configuration used to build query plans."""
    return [Rule(*row) for row in table.select(*Rule._fields).collect()]


def evaluate_rules(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    rules: Iterable[Rule],
    check_types: Mapping[str, CheckType] = CHECK_TYPES,
) -> DataFrame:
    """Return one row per rule with its ``status``, its ``observed`` value and the overall ``run_passed`` flag."""
    results: list[tuple] = []
    checks_by_table: dict[str, list[tuple[Rule, Measurement]]] = defaultdict(list)
    for rule in rules:
        try:
            if rule.table_name not in tables or rule.check_type not in check_types:
                raise InvalidRuleError("unknown table or check type")
            measurement = check_types[rule.check_type](rule, tables[rule.table_name])
            checks_by_table[rule.table_name].append((rule, measurement))
        except InvalidRuleError as exc:
            log.info("rule %s cannot be evaluated: %s", rule.rule_name, exc)
            results.append(_result_row(rule, ERROR))

    for table_results in run_concurrently(
        spark,
        *(
            partial(_evaluate_measurements, tables[name], checks_by_table[name])
            for name in checks_by_table
        ),
    ):
        results += table_results
    report = pa.Table.from_struct_array(
        pa.array(results, pa.struct(to_arrow_schema(_RESULT)))
    )
    all_passed = all(status == PASS for *_, status, _ in results)
    return (
        spark.createDataFrame(report, _RESULT)
        .coalesce(1)
        .withColumn("run_passed", lit(all_passed))
    )


def _evaluate_measurements(
    table: DataFrame, measurements: Sequence[tuple[Rule, Measurement]]
) -> list[tuple]:
    aggregates = sorted({measurement.aggregate for _, measurement in measurements})
    observed = {}
    try:
        for start in range(0, len(aggregates), AGGREGATES_PER_SCAN):
            batch = aggregates[start : start + AGGREGATES_PER_SCAN]
            batch_sql = ", ".join(f"double({aggregate})" for aggregate in batch)
            observed.update(
                zip(batch, table.agg(expr(f"array({batch_sql})")).first()[0])
            )
    except (PySparkException, Py4JJavaError):
        log.exception("table %s could not be checked", measurements[0][0].table_name)
        return [_result_row(rule, ERROR) for rule, _ in measurements]
    return [
        _result_row(
            rule,
            (
                PASS
                if measurement.passes(value := observed[measurement.aggregate])
                else FAIL
            ),
            value,
        )
        for rule, measurement in measurements
    ]


def _result_row(rule: Rule, status: str, observed: float | None = None) -> tuple:
    return *rule[: len(_RULE_COLUMNS)], status, observed
