"""Catalog work: discovering table schemas and declaring external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATALOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("data_type", T.StringType()),
])


def crawl_schemas(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per top-level column of each table as Spark reads it.

    ``tables`` maps a table name to its path. Spark reads only file footers
    here (schema discovery), and types are given in SQL form, structs in full.
    """
    rows = []
    for name, path in tables.items():
        schema = spark.read.format(fmt).load(path).schema
        for pos, f in enumerate(schema.fields, start=1):
            rows.append((name, f.name, pos, f.dataType.simpleString()))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def register_external_table(spark: SparkSession, name: str, path: str, fmt: str,
                            schema: T.StructType | None = None,
                            options: dict[str, str] | None = None) -> None:
    """Declare a table over existing files (if the name is free); ``schema`` may
    name a subset of the columns present. Dropping an external table later
    leaves its files in place."""
    cols = f"({schema.toDDL()})" if schema is not None else ""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {cols} USING {fmt}{opts} LOCATION '{path}'")


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{key}' = '{value}')")
