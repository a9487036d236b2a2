"""Incremental maintenance of stored tables without rewriting them whole.

Two storage layouts make partial rewrites possible with plain Parquet and
dynamic partition overwrite:

* keyed tables are partitioned by a bucket of the key, so merging a batch
  rewrites only the buckets that hold its keys. Ids that grow with time are cut
  into ranges: a load of new sales touches the newest ranges and those of the
  few ids sent again. Other keys are hashed;
* date-grain tables are partitioned by date, so a load rewrites only the
  dates it touches.

Before a rewrite the new contents of the touched partitions are checkpointed
to the shared folder, so the write never reads the files it replaces, and a
failed write can simply be run again: every step is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators.cleaning import dedupe, fill_missing_text
from vitrina.plans import sales as sales_plans
from vitrina.session import checkpoint_root

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
# Sale ids in one partition of the stored sales fact, some hundred megabytes.
SALES_PER_RANGE = 10_000_000


def hash_bucket(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def id_range(key: str, ids: int) -> Column:
    """Number of the range of ``ids`` consecutive ids that ``key`` falls in."""
    return F.floor(F.col(key) / F.lit(ids)).cast("int")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   keep_order: bool = False) -> DataFrame:
    """One row per key: the row that comes last in ``order``.

    The order columns are dropped unless ``keep_order``. An aggregation
    (``max_by``), so a key repeated in many rows is reduced map-side and
    never gathered into one task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and (keep_order or c not in order)]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest]))


def touched(df: DataFrame, column: str) -> list:
    """The distinct values of a partition column in ``df``.

    Values and not a join, because only they let the reader skip the other
    partitions. They are few: key buckets, or the dates of one load.
    """
    return [row[0] for row in df.select(column).distinct().collect()]


def among(column: str, values: Sequence) -> Column:
    """Whether the column has one of ``values``, null included."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def clustered(df: DataFrame, partition_cols: Sequence[str], bounded: bool = False) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    By default the rebalance hint lets adaptive execution split a partition
    value that holds a large share of the rows and merge small ones, so each
    output partition gets a few sizeable files instead of one per task. For
    ``bounded`` inputs (a micro-batch, an aggregate) a plain hash
    repartition over the shuffle partitions is used instead: each value goes
    to one task, and the tasks write in parallel.
    """
    if bounded:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n, *[F.col(c) for c in partition_cols])
    return df.hint("rebalance", *partition_cols)


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                          bounded: bool = False) -> None:
    (clustered(df, partition_cols, bounded).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Used for tables kept one partition per run, such as the weekly RFM
    history (one partition per cut date): rerunning a cut replaces that cut
    and leaves the others.
    """
    _overwrite_partitions(df, path, partition_cols)


def create_keyed_table(df: DataFrame, path: str, keys: Sequence[str], bucket: Column | None = None) -> None:
    """Store ``df`` (one row per key) partitioned by key bucket, by default a hash."""
    clustered(df.withColumn(BUCKET, hash_bucket(keys) if bucket is None else bucket), [BUCKET]).write.mode("overwrite") \
        .partitionBy(BUCKET).parquet(path)


def read_keyed_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def merge_into_keyed_table(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                           bucket: Column | None = None) -> None:
    """Insert or replace rows of a keyed table by key; ``batch`` has one row per key.

    ``bucket`` is the one that the table was created with; null keys are equal.

    Only the buckets holding the batch's keys are read (partition pruning on
    the bucket column) and rewritten. Merging the same batch twice leaves
    the same table.
    """
    checkpoint_root(spark)
    keys = list(keys)
    stored = spark.read.parquet(path)
    incoming = batch.withColumn(BUCKET, hash_bucket(keys) if bucket is None else bucket).checkpoint(eager=True)
    same_key = [stored[k].eqNullSafe(incoming[k]) for k in keys]
    kept = stored.where(among(BUCKET, touched(incoming, BUCKET))).join(incoming, same_key, "left_anti")
    merged = kept.unionByName(incoming.select(*stored.columns)).checkpoint(eager=True)
    _overwrite_partitions(merged, path, [BUCKET])


def merge_latest_into_keyed_table(spark: SparkSession, path: str, batch: DataFrame,
                                  keys: Sequence[str], order: Sequence[str]) -> None:
    """Keep, per key, whichever of the stored and the incoming rows is last in ``order``.

    An older row arriving late never replaces a newer stored one. ``batch`` may have
    several rows per key. Only the buckets holding the batch's keys are read and
    rewritten. Rows are moved once, by bucket, to be compared and written there.
    """
    checkpoint_root(spark)
    keys = list(keys)
    stored = spark.read.parquet(path)
    incoming = batch.withColumn(BUCKET, hash_bucket(keys))
    affected = stored.where(among(BUCKET, touched(incoming, BUCKET))).unionByName(incoming.select(*stored.columns))
    out = latest_per_key(affected.repartition(BUCKET), [BUCKET, *keys], list(order), keep_order=True).select(*stored.columns)
    (out.checkpoint(eager=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def latest_sales(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sales fact rows of raw sales, one per sale id: its last row in ``order``."""
    latest = latest_per_key(rows, ["id_trans"], list(order))
    return sales_plans.fact_ventas(fill_missing_text(latest.select(*(c for c in rows.columns if c not in order))))


def create_sales_fact(path: str, rows: DataFrame, order: Sequence[str] = ("_file_path", "_row_index"),
                      ids_per_range: int = SALES_PER_RANGE) -> None:
    """Store the sales fact of raw sales by ranges of the sale id, ready for upserts."""
    create_keyed_table(latest_sales(rows, order), path, ["id_trans"], id_range("id_trans", ids_per_range))


def upsert_sales_fact(spark: SparkSession, path: str, batch_rows: DataFrame,
                      order: Sequence[str] = ("_file_path", "_row_index"),
                      ids_per_range: int = SALES_PER_RANGE) -> None:
    """Merge newly arrived raw sales into the stored sales fact, by sale id.

    For each sale id in the batch, its last row in ``order`` (computed as
    the sales fact does) replaces the stored row or is inserted. Only the id
    ranges that the batch touches are read and rewritten; ``ids_per_range`` is
    that of :func:`create_sales_fact`.
    """
    merge_into_keyed_table(spark, path, latest_sales(batch_rows, order), ["id_trans"],
                           id_range("id_trans", ids_per_range))


def create_dated_table(df: DataFrame, path: str, date_col: str) -> None:
    clustered(df, [date_col]).write.mode("overwrite").partitionBy(date_col).parquet(path)


def read_dated_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def append_distinct_sales(spark: SparkSession, sales_path: str, load: DataFrame) -> DataFrame:
    """Add a load of raw sales to the date-partitioned table of distinct sale rows.

    The table keeps raw values (text not yet filled), so that an exact copy
    arriving in a later load is recognised and counted once. The dates the
    load touches are rebuilt as the distinct rows of their stored rows plus
    the load; other dates are not read or written. Returns the touched dates.
    """
    checkpoint_root(spark)
    stored = spark.read.parquet(sales_path)
    dates = load.select("fec_trans").distinct()
    old = stored.where(among("fec_trans", touched(dates, "fec_trans")))
    rebuilt = dedupe(old.select(*load.columns).unionByName(load)).checkpoint(eager=True)
    _overwrite_partitions(rebuilt, sales_path, ["fec_trans"])
    return dates.checkpoint(eager=True)


def refresh_daily_kpi(spark: SparkSession, kpi_path: str, sales_path: str, dates: DataFrame,
                      products: DataFrame, stores: DataFrame) -> None:
    """Recompute the daily sales KPIs of ``dates`` and rewrite only those dates.

    ``sales_path`` is the table kept by :func:`append_distinct_sales`.
    """
    checkpoint_root(spark)
    days = [d for d in touched(dates, "fec_trans") if d is not None]
    day_sales = spark.read.parquet(sales_path).where(among("fec_trans", days))
    fact = sales_plans.fact_ventas(fill_missing_text(day_sales))
    kpi = sales_plans.kpi_ventas_diarias(fact, products, stores)
    _overwrite_partitions(kpi.checkpoint(eager=True), kpi_path, ["fec_trans"], bounded=True)
