"""Small literal DataFrames, built in the JVM to avoid starting a Python worker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Sequence[Sequence[object]] = ()
) -> DataFrame:
    """Create a DataFrame with ``schema`` from ``rows`` of Python values or literal columns; empty by default."""
    if not rows:
        return (
            spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )
    records = [
        struct(
            *(
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(row, schema, strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))
