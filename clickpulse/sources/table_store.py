"""Several tables that change together.

A job first writes the new parts of its tables, each to a folder of its own, and
then one small record that names all folders that now make up the tables. Readers
follow the newest record, so they see all changes or none, and a job that stopped
before its record left nothing behind but unused folders. One writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._paths.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _records(self) -> list[str]:
        found = self._files.globStatus(self._paths.Path(f"{self.root}/records/*.json")) or []
        return sorted(s.getPath().getName() for s in found)

    def current(self) -> dict:
        """The newest record: ``tables``, the folders of each, and ``done``, what the last job noted."""
        names = self._records()
        if not names:
            return {"tables": {}, "done": None}
        return json.loads(self.spark.read.text(f"{self.root}/records/{names[-1]}", wholetext=True).first()[0])

    def new_folder(self, table: str) -> str:
        return f"{table}/{len(self._records()) + 1:09d}-{uuid.uuid4().hex[:8]}"

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows that a later record can make part of the table."""
        folder = self.new_folder(table)
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def commit(self, tables: dict[str, list[str]], done: str | None = None) -> None:
        """Make these folders the tables, all at once."""
        number = len(self._records()) + 1
        draft = self._paths.Path(f"{self.root}/records/.{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(json.dumps({"tables": tables, "done": done}).encode())
        out.close()
        if not self._files.rename(draft, self._paths.Path(f"{self.root}/records/{number:09d}.json")):
            raise RuntimeError("another job has written to these tables")

    def read(self, table: str, newest_by: str | None = None) -> DataFrame | None:
        """The rows of a table, or None before its first record; of each ``newest_by`` key only the last written row."""
        folders = self.current()["tables"].get(table)
        if not folders:
            return None
        rows = self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])
        if newest_by is None:
            return rows
        place = F.regexp_extract("_metadata.file_path", r"/(\d{9})-[^/]*/[^/]*$", 1)
        values = [c for c in rows.columns if c != newest_by]
        return rows.withColumn("_place", place).groupBy(newest_by).agg(F.max_by(F.struct(*values), "_place").alias("v")).select(newest_by, "v.*")
