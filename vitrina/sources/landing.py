"""Lake layout, listing and landing of raw sources.

A lake root holds one folder per layer (``raw``, ``clean``, ``analytics``)
and one Parquet table folder per table. Folder listing goes through the
Hadoop file system of the path, so the same code serves local disks, HDFS
and object stores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrina import schemas
from vitrina.sources.tables import MEMBER_PROTECTED_COLUMNS, Sources, read_declared, table_path

RAW, CLEAN, ANALYTICS = "raw", "clean", "analytics"


@dataclass(frozen=True)
class Lake:
    """Paths of the three layers below one root URI."""

    root: str

    def layer(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"

    def path(self, layer: str, name: str) -> str:
        return table_path(self.layer(layer), name)


def _fs_and_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_parquet_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the ``<name>.parquet`` entries (files or folders) of ``folder``.

    Other entries are ignored and sub-folders are not searched.
    """
    fs, path = _fs_and_path(spark, folder)
    names = []
    for status in fs.listStatus(path):
        entry = status.getPath().getName()
        if entry.endswith(".parquet"):
            names.append(entry[: -len(".parquet")])
    return sorted(names)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder`` that are no tables."""
    fs, path = _fs_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())
    return sorted(name for name in names if not name.endswith(".parquet"))


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _fs_and_path(spark, uri)
    return bool(fs.exists(path))


def remove(spark: SparkSession, uri: str) -> None:
    """Delete a table that the caller wrote in this run."""
    fs, path = _fs_and_path(spark, uri)
    fs.delete(path, True)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def stored_rows(spark: SparkSession, path: str) -> int:
    """Rows of a stored Parquet table (a footer-only count)."""
    return spark.read.parquet(path).count()


def partition_columns(stored: DataFrame, path: str) -> list[str]:
    """The columns that the table stored at ``path`` is partitioned by, as its folders name them."""
    inside = next(iter(stored.inputFiles()), "").rsplit(path.rstrip("/").rsplit("/", 1)[-1], 1)[-1]
    return [part.split("=")[0] for part in inside.split("/") if "=" in part]


class MissingSourceError(FileNotFoundError):
    """A source table is not in the landing folder."""


def land_raw_sources(spark: SparkSession, landing: str, lake: Lake,
                     tables: Sequence[str] | None = None) -> DataFrame:
    """Copy the tables of ``landing`` unchanged into the raw layer.

    Every ``<name>.parquet`` entry of the folder is landed, or only ``tables``.
    The declared sources must all be there and have their declared columns
    and types; any other table keeps those it has. Nothing is written before
    these checks have passed. A landed table replaces its earlier copy, repeated
    rows and nulls included. Returns one row per landed table: ``tabla`` and
    ``filas``, the rows landed.
    """
    present = list_parquet_tables(spark, landing)
    missing = sorted(set(tables or schemas.SOURCE_TABLES) - set(present))
    if missing:
        raise MissingSourceError(f"{landing} lacks the sources {', '.join(missing)}")
    found = {}
    for name in tables or present:
        path = table_path(landing, name)
        declared = name in schemas.SOURCE_SCHEMAS
        found[name] = read_declared(spark, path, name) if declared else spark.read.parquet(path)
    counts = []
    for name, df in found.items():
        target = lake.path(RAW, name)
        write_table(df, target)
        counts.append((name, stored_rows(spark, target)))
    return spark.createDataFrame(counts, "tabla string, filas bigint")


class StoredSources(Sources):
    """The tables of a lake: clean ones are read as stored, not cleaned again."""

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake.layer(RAW))
        self.lake = lake

    def clean(self, name: str, columns: list[str] | None = None) -> DataFrame:
        hashes = [StructField(f"{c}_hash", StringType()) for c in MEMBER_PROTECTED_COLUMNS if name == schemas.MEMBERS]
        schema = StructType(schemas.SOURCE_SCHEMAS[name].fields + hashes)
        # Selected by name: columns that the table is partitioned by are read last.
        return self.spark.read.schema(schema).parquet(self.lake.path(CLEAN, name)).select(*columns or schema.names)

    def clean_by_id(self, name: str) -> DataFrame:
        return self.clean(name)

    def clean_matching(self, name: str, ids: DataFrame) -> DataFrame:
        return self.clean(name).join(ids, ids.columns, "left_semi")

    def clean_by(self, name: str, column: str) -> DataFrame:
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self.clean(name).where(F.col(column).isNotNull()).repartition(tasks, column)

    def dates(self, name: str, date_col: str) -> DataFrame:
        return self.clean(name, [date_col])

    def analytics(self, names: Sequence[str]) -> dict[str, DataFrame] | None:
        """The stored analytics tables ``names``, or None unless all are there."""
        paths = {name: self.lake.path(ANALYTICS, name) for name in names}
        if all(exists(self.spark, path) for path in paths.values()):
            return {name: self.spark.read.parquet(path) for name, path in paths.items()}
        return None


def open_sources(spark: SparkSession, folder: str) -> Sources:
    """The tables below ``folder``: a folder of raw tables, or the root of a lake with all clean tables."""
    lake = Lake(folder)
    if all(exists(spark, lake.path(CLEAN, name)) for name in schemas.SOURCE_TABLES):
        return StoredSources(spark, lake)
    return Sources(spark, folder)
