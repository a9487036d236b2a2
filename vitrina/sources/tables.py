"""Reading raw source tables with their declared schemas.

A :class:`Sources` object stands for one folder of raw tables (a landing
folder, or the raw layer of a lake). It validates each table's stored schema
against the declared one once, reads with the declared schema, and hands out
the clean-layer form of each table. Master tables come back with a broadcast
hint only when their measured size proves them small.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vitrina import schemas
from vitrina.operators.cleaning import clean_table, protect_columns
from vitrina.operators.windows import DateAnchor

# Largest master table, in bytes of its values, that may be broadcast to every executor.
DEFAULT_BROADCAST_MAX_BYTES = 128 * 1024 * 1024

# Bytes that an id takes in a lookup table, for each byte of its value.
LOOKUP_FACTOR = 6

# Columns hashed in the clean layer of the member table.
MEMBER_PROTECTED_COLUMNS = ("genero", "rango_edad")

FOOTERS_AT_ONCE = 16  # files of a table whose schemas are read together

FILE_ORDER_COLUMNS = ("_file_path", "_row_index")


# Stored tables (see ``_fingerprint``) whose schema was already checked in this process.
_VALIDATED: set[tuple] = set()
# Bytes of stored tables, keyed by path and a fingerprint of its files.
_SIZES: dict[tuple, int] = {}


def _fingerprint(spark: SparkSession, path: str) -> tuple:
    """(path, bytes, files, modification time) of a stored table, from file metadata."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return (path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime())


class SchemaMismatchError(ValueError):
    """A stored source table does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored, declared) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatchError(
            f"source {name!r} has columns {got}, expected {want}")


def _file_schemas(spark: SparkSession, path: str) -> Iterator[StructType]:
    """The schema of every file of a table. Only footers are read, several at once."""
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) < 2:
        yield table.schema
        return
    reader = spark.read.option("basePath", path)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        yield from pool.map(lambda file: reader.parquet(file).schema, files)


def read_declared(spark: SparkSession, path: str, name: str,
                  validate: bool = True) -> DataFrame:
    """Read one source table with its declared schema.

    With ``validate`` the schema of every stored file (Parquet footer) must equal
    the declared one; otherwise :class:`SchemaMismatchError` is raised. Spark itself
    looks at one file only, and fills a column that another one lacks with nulls.
    """
    declared = schemas.SOURCE_SCHEMAS[name]
    if validate:
        version = _fingerprint(spark, path)
        if version not in _VALIDATED:
            for stored in _file_schemas(spark, path):
                check_schema(name, stored, declared)
            _VALIDATED.add(version)
    return spark.read.schema(declared).parquet(path)


def value_bytes(df: DataFrame) -> DataFrame:
    """One row with ``bytes``, what the values of ``df`` take in memory."""
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    row = sum(text, F.lit(8 * (len(df.columns) + len(text))))  # 8 bytes a value, 8 more for the place of a text
    return df.agg(F.coalesce(F.sum(row), F.lit(0)).cast("bigint").alias("bytes"))


def broadcast_ids(ids: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> tuple[DataFrame, bool]:
    """``ids``, hinted for broadcast if a lookup table of them is small, and whether it is."""
    small = value_bytes(ids).first()["bytes"] * LOOKUP_FACTOR <= max_bytes
    return (F.broadcast(ids) if small else ids), small


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the row's file path and position in its file.

    Ordering by these two columns reproduces the order in which rows were
    written, whatever the read partitioning.
    """
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.row_index").alias("_row_index"),
    )


class Sources:
    """The raw retail tables of one folder, plus their clean forms."""

    def __init__(self, spark: SparkSession, folder: str,
                 broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
                 validate: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.broadcast_max_bytes = broadcast_max_bytes
        self.validate = validate
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def raw(self, name: str) -> DataFrame:
        validate = self.validate and name not in self._checked
        df = read_declared(self.spark, self.path(name), name, validate=validate)
        self._checked.add(name)
        return df

    def latest(self, name: str, date_col: str) -> DateAnchor:
        """Latest value of ``date_col``, anchored on the raw table.

        Removing exact copies never changes a column's maximum, so this equals
        the clean table's latest date while reading one column and skipping
        the deduplication.
        """
        return DateAnchor(self.dates(name, date_col), date_col)

    def dates(self, name: str, date_col: str) -> DataFrame:
        """The dates of a table's rows. Exact copies add none, so they are left in."""
        return self.raw(name).select(date_col)

    def raw_in_file_order(self, name: str) -> DataFrame:
        """Raw rows with ``_file_path`` and ``_row_index`` (see :func:`with_file_order`)."""
        return with_file_order(self.raw(name))

    def clean(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Clean-layer form: exact copies dropped, null text filled.

        With ``columns``, only those are returned. For tables whose rows
        sharing an id are promised to be exact copies (``schemas.COPY_KEYS``)
        the copies are then dropped on the id plus those columns, so the scan
        reads only what the caller needs; other tables are deduplicated on
        every column first, as their copies can differ anywhere.

        Rows are moved before copies are dropped: few rows are copies, and a task
        that looks for them in the part of a file it reads holds all of that part.
        """
        key = schemas.COPY_KEYS.get(name)
        if columns is not None and key is not None:
            wanted = [key] + [c for c in columns if c != key]
            # Of such narrow rows a task would get very many, so all tasks share them.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return clean_table(self.raw(name).select(*wanted).repartition(tasks, *wanted)).select(*columns)
        raw = self.raw(name)
        df = clean_table(raw if name in schemas.MASTER_TABLES else raw.repartition(*raw.columns))
        if name == schemas.MEMBERS:
            df = protect_columns(df, MEMBER_PROTECTED_COLUMNS)
        return df if columns is None else df.select(*columns)

    def clean_by_id(self, name: str) -> DataFrame:
        """Clean rows, those of one id in one task, so that grouping them by id moves none."""
        return clean_table(self.raw(name).repartition(schemas.SOURCE_SCHEMAS[name].names[0]))

    def clean_by(self, name: str, column: str) -> DataFrame:
        """Clean rows with a ``column``, those of one value in one task.

        For a column that no value dominates. As many tasks as the session's shuffle
        partitions share the rows, for groupings that need far more room than these.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return clean_table(self.raw(name).where(F.col(column).isNotNull()).repartition(tasks, column))

    def ids(self, name: str) -> DataFrame:
        """Distinct ids of a table, hinted for broadcast when their size is proven small."""
        ids = self.raw(name).select(schemas.SOURCE_SCHEMAS[name].names[0]).distinct()
        return broadcast_ids(ids, self.broadcast_max_bytes)[0]

    def clean_matching(self, name: str, ids: DataFrame) -> DataFrame:
        """Clean rows whose id is in the one column of ``ids``.

        Filtering raw rows on the id before removing exact copies gives the
        same rows (the id is part of the compared row), while only the wanted
        ones are compared.
        """
        return clean_table(self.raw(name).join(ids, ids.columns, "left_semi"))

    @cached_property
    def _master_bytes(self) -> dict[str, int]:
        # Measured once per process and stored table version, in one small job.
        keys = {name: _fingerprint(self.spark, self.path(name)) for name in schemas.MASTER_TABLES}
        missing = [name for name, key in keys.items() if key not in _SIZES]
        if missing:
            sizes = reduce(DataFrame.unionByName, [
                value_bytes(self.raw(name)).select(F.lit(name).alias("t"), "bytes") for name in missing])
            for row in sizes.collect():
                _SIZES[keys[row["t"]]] = row["bytes"]
        return {name: _SIZES[key] for name, key in keys.items()}

    def dimension(self, name: str) -> DataFrame:
        """Clean master table, hinted for broadcast when its size is proven small.

        The size is that of the whole raw table, so it bounds any columns of the
        clean one (filled text adds a few bytes). Larger tables are left to the
        planner and adaptive execution.
        """
        df = self.clean(name)
        if name in schemas.MASTER_TABLES and self._master_bytes[name] <= self.broadcast_max_bytes:
            return F.broadcast(df)
        return df
