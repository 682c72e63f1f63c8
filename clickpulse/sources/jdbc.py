"""Database tables over JDBC: reading live shop tables and overwriting a mart.

Both need a JDBC driver on the classpath and a reachable database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a database table, split into ``partitions`` range reads when a numeric
    ``partition_column`` and its bounds are given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     batch_size: int = 10_000) -> None:
    """Overwrite a database table with ``df`` (truncating rather than dropping it)."""
    (df.write.mode("overwrite").option("truncate", True).option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
