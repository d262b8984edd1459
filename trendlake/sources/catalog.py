"""Register stored tables in the Spark catalog under names such as ``enriched.channel_analytics``."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trendlake.sources.storage import Location
from trendlake.sources.tables import Table


def sql_name(table: Table) -> str:
    return f"{table.spec.layer}.{table.spec.name}"


def register_tables(root: str, tables: Iterable[Table]) -> None:
    """Register each table as an external table in its layer's database.

    Re-registering recreates the table definitions and discovers new partitions; no data is moved or deleted.
    """
    for table in tables:
        spark = table.spark
        name = sql_name(table)
        layer = table.spec.layer
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {_quote_sql_string(f'{root}/{layer}')}"
        )
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{name} is taken by something other than an external table"
                )
            spark.sql(f"DROP TABLE {name}")
        spark.sql(_create_table_ddl(table))
        if table.partitions and Location(spark, table.path).exists():
            spark.catalog.recoverPartitions(name)


def _create_table_ddl(table: Table) -> str:
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partitions)})" if table.partitions else ""
    )
    return (
        f"CREATE TABLE {sql_name(table)} ({table.stored_schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_sql_string(Location(table.spark, table.path).qualified)}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_row_counts(tables: Iterable[Table]) -> DataFrame:
    """Return the row count of each registered table, queried through the catalog."""
    count_dfs = [
        table.spark.sql(
            f"SELECT :layer AS layer, :name AS table_name, count(*) AS row_count FROM {sql_name(table)}",
            {"layer": table.spec.layer, "name": table.spec.name},
        )
        for table in tables
    ]
    return reduce(DataFrame.unionByName, count_dfs).withColumn(
        "has_rows", col("row_count") > 0
    )
