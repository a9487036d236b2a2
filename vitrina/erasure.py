"""Erasing loyalty members from every stored layer of a lake.

Every table of the lake with member ids is found by its columns. Parquet tables
cannot be changed in place, so a table that holds a requested member is written
anew without them beside the layers (``erasure`` folder), and then replaced by that
copy. If a run stops while a table is being replaced, the copy is complete: the
next run takes it from there. If it stops later, the next run writes that copy anew,
so none is left from which members could come back. Copies and the list of ids are
removed at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas as S
from vitrina.plans.incremental import clustered
from vitrina.sources.landing import CLEAN, RAW, Lake, exists, list_folders, list_parquet_tables, partition_columns, remove, stored_rows, write_table
from vitrina.sources.tables import broadcast_ids

ERASURE = "erasure"
MEMBER = "id_miembro"
# Tables with one row per event, kept without the member; members' own rows are deleted.
ANONYMISED = (S.SALES, S.VISITS, "fact_ventas")


def _complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def member_tables(spark: SparkSession, lake: Lake) -> list[tuple[str, str]]:
    """Layer and name of every stored table with member ids, or with a copy of an earlier run.

    The clean and raw member tables come last: requests can be read from them again
    until everything else is done.
    """
    found = set()
    for layer in list_folders(spark, lake.root):
        if layer != ERASURE:
            found |= {(layer, name) for name in list_parquet_tables(spark, lake.layer(layer))
                      if _complete(spark, lake.path(layer, name)) and MEMBER in spark.read.parquet(lake.path(layer, name)).columns}
    if exists(spark, lake.layer(ERASURE)):
        for layer in list_folders(spark, lake.layer(ERASURE)):
            found |= {(layer, name) for name in list_parquet_tables(spark, lake.layer(f"{ERASURE}/{layer}"))
                      if _complete(spark, lake.path(f"{ERASURE}/{layer}", name))}
    return sorted(found, key=lambda t: (t[1] == S.MEMBERS, [CLEAN, RAW].index(t[0]) + 1 if t[0] in (CLEAN, RAW) else 0, t))


def _replace(df: DataFrame, path: str, partitions: list[str], grouped: bool = True) -> int:
    """Write ``df`` to ``path``. Rows read from a partitioned table are ``grouped`` and stay in their tasks."""
    if partitions:
        ((df if grouped else clustered(df, partitions)).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partitions).parquet(path))
    else:
        write_table(df, path)
    return stored_rows(df.sparkSession, path)


def _without(df: DataFrame, ids: DataFrame, anonymise: bool) -> DataFrame:
    """Rows of ``df`` without the members ``ids``, or with their id set to null."""
    if not anonymise:
        return df.join(ids, MEMBER, "left_anti")
    marked = df.join(ids.withColumn("_requested", F.lit(True)), MEMBER, "left")
    kept: Column = F.when(F.col("_requested").isNull(), F.col(MEMBER)).alias(MEMBER)
    return marked.select(*[kept if c == MEMBER else c for c in df.columns])


def erase_members(spark: SparkSession, lake_root: str, requested: DataFrame) -> DataFrame:
    """Erase the members in the column ``id_miembro`` of ``requested`` from all layers.

    Their rows are deleted from the member tables and from every table about members, such
    as scores; their sales and visits stay, without the id. Other rows do not change
    and scores are not computed again. Tables without a requested member are not
    rewritten, so a second run changes nothing; after a stop, a run with the same
    members completes the erasure. One row per table: ``capa``, ``tabla``,
    ``filas_borradas``, ``filas_anonimizadas`` and ``filas_restantes``.
    """
    lake = Lake(lake_root)
    listed = lake.path(ERASURE, "requested")
    write_table(requested.select(MEMBER).where(F.col(MEMBER).isNotNull()).distinct(), listed)
    ids, few = broadcast_ids(spark.read.parquet(listed))
    report = []
    for layer, name in member_tables(spark, lake):
        path, copy = lake.path(layer, name), lake.path(f"{ERASURE}/{layer}", name)
        left_over = _complete(spark, copy)
        if not _complete(spark, path) and left_over:
            _replace(spark.read.parquet(copy), path, partition_columns(spark.read.parquet(copy), copy))
        stored = spark.read.parquet(path)
        held, affected = stored.count(), stored.select(MEMBER).join(ids, MEMBER, "left_semi").count()
        anonymise = name in ANONYMISED
        if affected or left_over:
            partitions = partition_columns(stored, path)
            _replace(_without(stored, ids, anonymise), copy, partitions, grouped=few)
            held = _replace(spark.read.schema(stored.schema).parquet(copy), path, partitions)
            remove(spark, copy)
        report.append((layer, name, 0 if anonymise else affected, affected if anonymise else 0, held))
    remove(spark, listed)
    return spark.createDataFrame(
        report, "capa string, tabla string, filas_borradas bigint, filas_anonimizadas bigint, filas_restantes bigint")
