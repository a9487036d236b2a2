"""Idempotent micro-batch sinks shared by the streaming jobs.

Structured Streaming replays the last micro-batch after a restart, possibly
after some of its writes were already committed. Each sink therefore gives
the same stored tables whether a batch is applied once, twice, or resumed
half-way: stored rows carry the id of the batch that first saw them, so a
replayed batch still recognises "its" new rows, and tables derived per batch
are written into a partition of that batch id with dynamic overwrite, so a
replay replaces instead of adding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitrina.operators.cleaning import fill_missing_text, row_digest, struct_digest
from vitrina.plans.incremental import among, touched
from vitrina.sources.landing import exists

# Bit i is set when the i-th text column was null before filling, so that a
# raw null and a raw 'SIN_DATO' text stay different rows.
TEXT_NULLS = "_texto_nulo"
# Micro-batch that first stored a row.
BATCH_ID = "_lote"


def text_null_mask(df: DataFrame) -> Column:
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    mask = F.lit(0)
    for i, c in enumerate(text_cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return mask.cast("int")


def fill_with_mask(raw: DataFrame) -> DataFrame:
    """Raw rows, text filled, plus the null mask of the raw text; only equal raw rows give equal ones."""
    return fill_missing_text(raw.withColumn(TEXT_NULLS, text_null_mask(raw)))


def unknown_rows(arrived: DataFrame, known: DataFrame | None, place: Sequence[str], tasks: int) -> DataFrame:
    """The distinct rows in the struct ``_row`` of ``arrived`` whose digest is not in ``_digest`` of ``known``.

    Equal rows have the same values in the columns ``place``, by which ``tasks`` tasks share them.
    """
    compared = arrived.withColumn("_digest", F.lit(None).cast("binary"))
    if known is not None:
        compared = compared.unionByName(known.withColumn("_row", F.lit(None)))
    return (compared.repartition(tasks, *place)
            .withColumn("_digest", F.coalesce("_digest", struct_digest(F.col("_row")))).groupBy(*place, "_digest")
            .agg(F.first("_row").alias("_row"), F.count_if(F.col("_row").isNull()).alias("_known"))
            .where("_known = 0").select("_row.*"))


def append_new_rows(spark: SparkSession, batch: DataFrame, path: str,
                    partition_col: str | None, batch_id: int) -> DataFrame:
    """Store the clean rows of ``batch`` first seen in batch ``batch_id``; return them.

    The stored table holds clean rows, the text-null mask and the id of the
    batch that first saw each row, so a copy arriving in any later batch is
    recognised exactly. The returned rows are those no earlier batch stored;
    on a replay of ``batch_id`` they include rows the interrupted attempt
    already stored, which are not written again.

    Rows are moved once, to the task that compares and writes them; of stored
    rows only digests are moved, and those of new rows are made where they arrive.
    """
    incoming = fill_with_mask(batch)
    cols = incoming.columns
    schema = StructType([*incoming.schema.fields, StructField(BATCH_ID, LongType())])
    dates = [partition_col] if partition_col else []
    values = touched(batch, partition_col) if partition_col else []
    # A live batch is mostly one date: few dates are spread over all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64(*cols), F.lit(max(1, tasks // max(1, len(values))))).alias("_spread")

    def stored() -> DataFrame:
        rows = spark.read.schema(schema).parquet(path)
        # A copy has the same date, so other dates are not read.
        return rows.where(among(partition_col, values)) if partition_col else rows

    known = stored().select(*cols).select(*dates, spread, row_digest(incoming).alias("_digest")) if exists(spark, path) else None
    arrived = incoming.select(*dates, spread, F.struct(*cols).alias("_row"))
    new = unknown_rows(arrived, known, [*dates, "_spread"], tasks).withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
    new.write.mode("append").partitionBy(*dates).parquet(path)
    return stored().where(F.col(BATCH_ID) == batch_id).select(*cols)


def write_batch_output(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the output of batch ``batch_id``, replacing an earlier attempt's."""
    (df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_ID).parquet(path))


def read_clean(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The clean rows stored by :func:`append_new_rows`, mask dropped."""
    return spark.read.parquet(path).select(*columns)
