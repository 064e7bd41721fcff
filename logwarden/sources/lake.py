"""The lake: plain Spark tables at ``<root>/<layer>/<name>``, layers bronze (raw), silver (parsed,
clean and quarantine) and gold (alerts), plus the marts.

Streamed tables only ever grow: a stream appends what a table does not hold yet (``streaming/sinks.py``).

Tables that are replaced in full keep every replacement under a ``version``. One append to the small
table ``published`` names the new version of all tables that belong together, so readers see either
all old or all new ones.

A table that has not been written yet reads as empty with its schema.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED = T.StructType([T.StructField("name", T.StringType()), T.StructField("version", T.StringType())])

#: Layer and name.
Table = tuple[str, str]


class Lake:
    """A lake rooted at ``root`` (any Hadoop file system URI), its tables in ``table_format``: Parquet, or
    another one that Spark can append to, such as Delta. Checkpoints of the streams that write it lie in
    ``checkpoints``, or inside the lake."""

    def __init__(self, spark: SparkSession, root: str, table_format: str = "parquet",
                 checkpoints: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = table_format
        self.checkpoints = (checkpoints or f"{self.root}/_checkpoints").rstrip("/")

    @property
    def file_options(self) -> dict[str, str]:
        """How files are written. Log text takes a third less room in Zstandard than in Snappy."""
        return {"compression": "zstd"} if self.format == "parquet" else {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    # -- growing tables --------------------------------------------------------------------
    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.format(self.format).mode("append").options(**self.file_options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(layer, name))

    def read_folders(self, layer: str, name: str, schema: T.StructType, column: str,
                     values: Iterable[object]) -> DataFrame:
        """The rows with one of ``values`` in a column that the table is partitioned by. Of a Parquet
        table no other folder is listed or opened, however many there are."""
        path = self.path(layer, name)
        if self.format != "parquet":
            return (self.spark.read.format(self.format).load(path).filter(F.col(column).isin(*values))
                    .select(*schema.fieldNames()))
        folders = [f for v in values if path_exists(self.spark, f := f"{path}/{column}={v}")]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", path).parquet(*folders)
                .select(*schema.fieldNames()))

    def newest_folder(self, layer: str, name: str, schema: T.StructType, column: str) -> DataFrame:
        """The rows with the greatest value in a column that the table is partitioned by, which is found from
        the names of a Parquet table's folders before any data is read."""
        path = self.path(layer, name)
        if self.format != "parquet" or self.current_version(layer, name) or not self.exists(layer, name):
            table = self.read(layer, name, schema)
            return table.filter(F.col(column) == table.agg(F.max(column)).first()[0])
        fs, folder = file_system(self.spark, path)
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        values = [n.split("=", 1)[1] for n in names if n.startswith(f"{column}=") and not n.endswith("__")]
        return self.read_folders(layer, name, schema, column, [max(values)] if values else [])

    def read_stream(self, layer: str, name: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """A growing table read as a stream, also before its first row."""
        if self.format == "parquet":
            fs, folder = file_system(self.spark, self.path(layer, name))
            fs.mkdirs(folder)
        elif not self.exists(layer, name):
            self.append(self.spark.createDataFrame([], schema), layer, name)
        reader = self.spark.readStream.format(self.format)
        if self.format == "parquet":
            reader = reader.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(self.path(layer, name)).select(*schema.fieldNames())

    # -- replaced tables -------------------------------------------------------------------
    def stage(self, tables: Mapping[Table, DataFrame], partition_by: Mapping[Table, Sequence[str]] | None = None,
              version: str | None = None) -> str:
        """Write every table as a new version that readers do not see yet; returns the version. Passing
        that of an earlier call adds tables to it."""
        version = version or f"v{time.time_ns():020d}"
        for table, df in tables.items():
            layout = (partition_by or {}).get(table, ())
            self.append(laid_out(df, layout).withColumn("version", F.lit(version)), *table, ["version", *layout])
        return version

    def publish(self, version: str, tables: Iterable[Table]) -> None:
        """Make these tables of a staged version current, all at once: they are one file of one append."""
        rows = [("/".join(table), version) for table in tables]
        self.append(self.spark.createDataFrame(rows, PUBLISHED).coalesce(1), "marts", "published")

    def replace(self, tables: Mapping[Table, DataFrame],
                partition_by: Mapping[Table, Sequence[str]] | None = None) -> str:
        """Replace every table in ``tables`` together; returns the version."""
        version = self.stage(tables, partition_by)
        self.publish(version, tables)
        return version

    def current_version(self, layer: str, name: str) -> str | None:
        published = read_or_empty(self.spark, self.path("marts", "published"), PUBLISHED, self.format)
        return published.filter(F.col("name") == f"{layer}/{name}").agg(F.max("version")).first()[0]

    def _only_staged(self, layer: str, name: str) -> bool:
        """Whether a table without a current version has versions that were never published."""
        if not self.exists(layer, name):
            return False
        if self.format != "parquet":
            return "version" in self.spark.read.format(self.format).load(self.path(layer, name)).columns
        fs, folder = file_system(self.spark, self.path(layer, name))
        return any(status.getPath().getName().startswith("version=") for status in fs.listStatus(folder))

    def create_view(self, layer: str, name: str, schema: T.StructType) -> None:
        """A SQL view ``name`` of a replaced table. Every query of it finds the version that is current then."""
        columns = ", ".join(f"`{c}`" for c in schema.fieldNames())
        published = f"{self.format}.`{self.path('marts', 'published')}`"
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {columns} "
                       f"FROM {self.format}.`{self.path(layer, name)}` WHERE version = "
                       f"(SELECT max(version) FROM {published} WHERE name = '{layer}/{name}')")

    def read_staged(self, layer: str, name: str, version: str, schema: T.StructType) -> DataFrame:
        """A version of a table, published or not."""
        return self.read_folders(layer, name, schema, "version", [version])

    # -- reads -----------------------------------------------------------------------------
    def read(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """All rows of a growing table, or the current version of a replaced one; empty if it was never
        written. Other read errors propagate."""
        if version := self.current_version(layer, name):
            return self.read_staged(layer, name, version, schema)
        if self._only_staged(layer, name):
            return self.spark.createDataFrame([], schema)
        return read_or_empty(self.spark, self.path(layer, name), schema, self.format)


def laid_out(df: DataFrame, partition_by: Sequence[str] | None) -> DataFrame:
    """Rows of a layout folder together, so that the number of files follows the size of the data:
    adaptive execution joins small folders' rows in one writer and splits large ones over several."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  table_format: str = "parquet") -> DataFrame:
    """Read a table folder; a folder that does not exist yet reads as empty with ``schema``.
    Any other error, such as unreadable files, propagates."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(table_format)
    if table_format == "parquet":
        reader = reader.schema(schema)
    return reader.load(path).select(*schema.fieldNames())
