"""Writing result tables and keeping versioned tables in a shared folder.

:class:`VersionedTable` keeps immutable versions of one table plus an
append-only commit log, both as ordinary Spark-written folders:

* ``<root>/data/<attempt-id>/`` - the rows of one version (Parquet);
* ``<root>/_log/version=<n>/`` - one JSON record that makes version ``n`` current
  and says where its rows are, with free-form metadata (cutoff, horizon, files).

A version becomes visible only when Spark's job commit publishes its log record,
so a reader sees either the old or the new version, never a half-written one.
A failed attempt leaves an unreferenced data folder and no record; the next
attempt writes a fresh folder. Nothing is deleted or overwritten, which keeps a
single writer safe to stop and restart at any point.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "data_path string, meta string"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table folder with atomic version replacement and a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """Committed versions: version, data_path, meta (JSON text)."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA + ", version int").json(f"{self.root}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA + ", version int")

    def current(self) -> dict | None:
        """The latest committed version as a dict (version, data_path, meta), or None."""
        row = self.log().orderBy(F.col("version").desc()).limit(1).collect()
        if not row:
            return None
        rec = row[0].asDict()
        rec["meta"] = json.loads(rec["meta"]) if rec["meta"] else {}
        return rec

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(cur["data_path"])

    def commit(self, df: DataFrame, meta: dict | None = None,
               partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns the version number."""
        cur = self.current()
        version = 0 if cur is None else cur["version"] + 1
        data_path = f"{self.root}/data/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data_path)
        self.publish(version, data_path, meta)
        return version

    def publish(self, version: int, data_path: str, meta: dict | None = None) -> None:
        """Append the log record that makes ``data_path`` version ``version``."""
        self.publish_records(version, [(data_path, meta or {})])

    def publish_records(self, version: int, records: list[tuple[str, dict]]) -> None:
        """Append several log records (data_path, meta) under one version; all become visible at once."""
        rows = [(path, json.dumps(meta, default=str, sort_keys=True)) for path, meta in records]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").json(
            f"{self.root}/_log/version={version}")
