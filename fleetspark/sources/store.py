"""The Parquet store: four tables under one root folder.

Layout::

    <root>/telemetry_history/event_date=.../          insert-only, partitioned by event date
    <root>/quarantine_events/                         insert-only
    <root>/fleet_current_state/                       one row per vehicle, rewritten per load
    <root>/daily_operational_metrics/operational_date=.../
                                                      touched dates rewritten per load
    <root>/_ids/                                      which ids the insert-only tables hold
    <root>/_loads/<load_id>/                          staging and markers of each load

Spark does not enforce keys, so the loads keep them (see :mod:`fleetspark.plans.load`).
All reads and writes go through the DataFrame API, so the root may be any file system
Spark can write to.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.schemas import INSERT_ONLY, STORED_PARTITIONS, STORED_SCHEMAS
from fleetspark.sources.id_index import IdIndex

LOADS = "_loads"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


class TelemetryStore:
    """Paths and typed readers of the four stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return _join(self.root, table)

    def load_path(self, load_id: str, *parts: str) -> str:
        return _join(self.root, LOADS, load_id, *parts)

    def ids(self, table: str) -> IdIndex:
        """The index of the ids in an insert-only table."""
        return IdIndex(self, table)

    def read_text(self, path: str) -> str | None:
        return read_text_file(self.spark, path)

    def write_text(self, path: str, text: str) -> None:
        write_text_file(self.spark, path, text)

    def read(self, table: str) -> DataFrame:
        """The stored table with its declared schema; empty if it was never written."""
        schema = STORED_SCHEMAS[table]
        if exists(self.spark, self.path(table)):
            try:
                return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())
            except AnalysisException:
                pass
        return self.spark.createDataFrame([], schema)

    def write_table(self, table: str, rows: DataFrame, mode: str) -> None:
        """Write ``rows`` in the stored column order; partitioned tables by their column.

        With ``mode="overwrite"`` on a partitioned table only the partitions present in
        ``rows`` are replaced (dynamic partition overwrite). Rows of a partitioned table are
        gathered by their partition value, and adaptive execution splits busy values among
        as many tasks as their size needs and joins small ones.
        """
        schema = STORED_SCHEMAS[table]
        ordered = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        partition = STORED_PARTITIONS[table]
        if partition:
            ordered = ordered.hint("rebalance", F.col(partition))
        if mode == "overwrite" and table in INSERT_ONLY:
            self.ids(table).forget()
        writer = ordered.write.mode(mode)
        if partition:
            writer = writer.partitionBy(partition).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table))

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Make the stored table equal ``rows``: partition values that they lack are emptied."""
        partition = STORED_PARTITIONS[table]
        if partition:
            gone = self.read(table).select(partition).distinct().join(rows.select(partition).distinct(), partition, "left_anti")
            # One value per date, never per row.
            values = [str(r[0]) for r in gone.where(F.col(partition).isNotNull()).collect()]
        self.write_table(table, rows, "overwrite")
        if partition:
            nothing = self.spark.createDataFrame([], STORED_SCHEMAS[table]).drop(partition)
            for value in values:
                nothing.write.mode("overwrite").parquet(f"{self.path(table)}/{partition}={value}")

    def create_tables(self) -> list[str]:
        """Create every stored table that does not exist yet, empty, with its schema."""
        created = []
        for table, schema in STORED_SCHEMAS.items():
            if not exists(self.spark, self.path(table)):
                self.write_table(table, self.spark.createDataFrame([], schema), "overwrite")
                created.append(table)
        return created

    def initialise(self, tables: dict[str, DataFrame]) -> None:
        """Create the store from existing tables (for example an earlier system's export)."""
        for table, rows in tables.items():
            self.write_table(table, rows, "overwrite")


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Parquet under ``path`` (a glob is allowed), or None when nothing matches."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (staging of the current load).

    Uses the Hadoop file system of the path, so it works on any store Spark writes to.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (a marker) through the Hadoop file system of ``path``."""
    hadoop_path, fs = _fs(spark, path)
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    hadoop_path, fs = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    hadoop_path, fs = _fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    if is_local(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
