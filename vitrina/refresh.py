"""The daily refresh: land, clean, build the analytics tables, check them.

Every table is replaced whole (overwrite), never appended, so a rerun after a
failure at any step, or a second run on the same inputs, leaves the same
tables. Each layer is read back from storage by the next one: the lineage is
cut at every table, the sales fact is computed once for the eleven tables
that use it, and a lost executor only costs the step that was running.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrina import schemas as S
from vitrina.operators.cleaning import clean_table, protect_columns
from vitrina.plans import conversion, customers, dimensions, inventory, quality, sales
from vitrina.plans import returns as returns_plans
from vitrina.sources.landing import (
    ANALYTICS,
    CLEAN,
    RAW,
    Lake,
    StoredSources,
    exists,
    land_raw_sources,
    partition_columns,
    stored_rows,
    write_table,
)
from vitrina.sources.tables import DEFAULT_BROADCAST_MAX_BYTES, MEMBER_PROTECTED_COLUMNS, value_bytes

LOG = logging.getLogger(__name__)

QUALITY = "quality"
# Tables stored partitioned by date, so trailing windows and the latest
# snapshot read only the dates they need (partition pruning). The sales fact is
# so only if the clean sales are.
DATE_PARTITIONS = {
    (CLEAN, S.SALES): "fec_trans",
    (CLEAN, S.STOCK): "fec_snapshot",
    (ANALYTICS, "fact_ventas"): "fec_trans",
}


# Rows of a table for which one more task may share the rows of each date.
ROWS_PER_SHARE = 20_000_000


class AnalyticsLayer:
    """Builds analytics tables of a lake from its stored clean tables.

    ``table(name)`` gives an analytics table that others are derived from: as
    stored, once :meth:`write` has written it here, else computed.
    """

    def __init__(self, spark: SparkSession, lake: Lake, as_of: dt.date | None = None,
                 broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES):
        self.spark = spark
        self.lake = lake
        self.as_of = as_of
        self.broadcast_max_bytes = broadcast_max_bytes
        self.clean = StoredSources(spark, lake).clean
        self._schemas: dict[str, StructType] = {}
        self._masters: dict[str, DataFrame] = {}

    def master(self, name: str) -> DataFrame:
        """A clean master table, hinted for broadcast when its measured size is small."""
        if name not in self._masters:
            df = self.clean(name)
            small = value_bytes(df).first()["bytes"] <= self.broadcast_max_bytes
            self._masters[name] = F.broadcast(df) if small else df
        return self._masters[name]

    def _sales_by_date(self) -> bool:
        """Whether the clean sales are stored by date, so that the fact's rows are read in that order."""
        return partition_columns(self.clean(S.SALES), self.lake.path(CLEAN, S.SALES)) == [DATE_PARTITIONS[CLEAN, S.SALES]]

    def table(self, name: str) -> DataFrame:
        if name not in self._schemas:
            return ANALYTICS_TABLES[name](self)
        schema = self._schemas[name]
        return self.spark.read.schema(schema).parquet(self.lake.path(ANALYTICS, name)).select(*schema.names)

    def write(self, name: str) -> int:
        """Build and store a table, replacing the previous one; returns its rows."""
        df = ANALYTICS_TABLES[name](self)
        # Moving all sales to store them by date takes longer than it saves the tables built on them.
        rows = write_layer_table(self.lake, ANALYTICS, name, df, by_date=self._sales_by_date())
        self._schemas[name] = df.schema
        return rows


# How each analytics table is built, in an order in which tables come after those they use.
ANALYTICS_TABLES: dict[str, Callable[[AnalyticsLayer], DataFrame]] = {
    "dim_productos": lambda t: dimensions.dim_productos(t.clean(S.PRODUCTS), t.master(S.SUPPLIERS)),
    "dim_tiendas": lambda t: dimensions.dim_tiendas(t.clean(S.STORES)),
    "dim_clientes": lambda t: dimensions.dim_clientes(t.clean(S.MEMBERS), t.as_of),
    "fact_ventas": lambda t: sales.fact_ventas(t.clean(S.SALES)),
    "fact_inventario": lambda t: inventory.fact_inventario(
        t.clean(S.STOCK), t.table("fact_ventas"), t.master(S.PRODUCTS), t.master(S.SUPPLIERS)),
    "referencias_riesgo_quiebre_7d": lambda t: inventory.referencias_riesgo_quiebre_7d(t.table("fact_inventario")),
    "fact_devoluciones": lambda t: returns_plans.fact_devoluciones(
        t.clean(S.RETURNS), t.clean(S.SALES), t.master(S.PRODUCTS), t.master(S.SUPPLIERS)),
    "kpi_devoluciones_patrones": lambda t: returns_plans.kpi_devoluciones_patrones(
        t.table("fact_devoluciones"), t.table("fact_ventas"), t.master(S.PRODUCTS)),
    "fact_rfm_clientes": lambda t: customers.fact_rfm_clientes(t.table("fact_ventas")),
    "kpi_segmentos_rfm": lambda t: customers.kpi_segmentos_rfm(t.table("fact_rfm_clientes")),
    "kpi_conversion_canal_categoria": lambda t: conversion.kpi_conversion_canal_categoria(
        t.clean(S.VISITS), t.table("fact_ventas"), t.master(S.PRODUCTS)),
    "kpi_ventas_diarias": lambda t: sales.kpi_ventas_diarias(
        t.table("fact_ventas"), t.master(S.PRODUCTS), t.master(S.STORES)),
    "vista_dashboard_ejecutivo": lambda t: sales.vista_dashboard_ejecutivo(
        t.table("fact_ventas"), t.master(S.PRODUCTS), t.master(S.STORES)),
}


def clean_by_date(raw: DataFrame, date_col: str, rows: int) -> DataFrame:
    """Clean form of a raw table of ``rows`` rows, moved once to remove copies and to be written by date.

    In a large table the rows of a date are shared between several tasks.
    """
    share = F.pmod(F.xxhash64(*raw.columns), F.lit(1 + rows // ROWS_PER_SHARE))
    return clean_table(raw.withColumn("_share", share).repartition(date_col, "_share")).drop("_share")


def write_layer_table(lake: Lake, layer: str, name: str, df: DataFrame, by_date: bool = True) -> int:
    """Replace a table of the lake; returns its rows.

    With ``by_date`` a table listed so is partitioned by date. The rows of a date
    must be in few tasks then, as they stay there.
    """
    path = lake.path(layer, name)
    date_col = DATE_PARTITIONS.get((layer, name))
    if date_col and by_date:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(date_col).parquet(path)
    else:
        write_table(df, path)
    return stored_rows(df.sparkSession, path)


def check_stored_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Run the quality checks on the stored analytics tables and store their report and the volume alert."""
    stored = {name: spark.read.parquet(lake.path(ANALYTICS, name)) for name in ANALYTICS_TABLES
              if exists(spark, lake.path(ANALYTICS, name))}
    path = lake.path(QUALITY, "quality_report")
    write_table(quality.quality_report(stored), path)
    if "fact_ventas" in stored:
        write_table(quality.volume_alert(stored["fact_ventas"]), lake.path(QUALITY, "volume_alert"))
    return spark.read.parquet(path)


def daily_refresh(spark: SparkSession, landing: str, lake_root: str,
                  as_of: dt.date | None = None, fail_on_checks: bool = False,
                  broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Run the whole daily job and report rows written per table and the verdict.

    Output rows: (``capa``, ``tabla``, ``filas``) for the 8 raw, 8 clean and
    13 analytics tables, plus (``quality``, ``verdict``, number of FAILED
    checks). The quality report and the volume alert are also stored in the
    lake's ``quality`` folder. With ``fail_on_checks`` a failed check raises
    :class:`quality.QualityCheckFailed` after everything is written.
    """
    lake = Lake(lake_root)
    landed = land_raw_sources(spark, landing, lake, S.SOURCE_TABLES).collect()
    held = {r["tabla"]: r["filas"] for r in landed}
    rows = [(RAW, name, n) for name, n in held.items()]
    for name in S.SOURCE_TABLES:
        raw, date_col = spark.read.parquet(lake.path(RAW, name)), DATE_PARTITIONS.get((CLEAN, name))
        df = clean_by_date(raw, date_col, held[name]) if date_col else clean_table(raw)
        if name == S.MEMBERS:
            df = protect_columns(df, MEMBER_PROTECTED_COLUMNS)
        rows.append((CLEAN, name, write_layer_table(lake, CLEAN, name, df)))
    layer = AnalyticsLayer(spark, lake, as_of, broadcast_max_bytes)
    rows.extend((ANALYTICS, name, layer.write(name)) for name in ANALYTICS_TABLES)

    failed = quality.failed_checks(check_stored_tables(spark, lake)).first()["fallidas"]
    rows.append((QUALITY, "verdict", failed))
    if fail_on_checks and failed:
        raise quality.QualityCheckFailed(f"{failed} quality checks failed; see {lake.path(QUALITY, 'quality_report')}")
    return spark.createDataFrame(rows, "capa string, tabla string, filas bigint")


def rebuild_analytics_layer(spark: SparkSession, lake_root: str, as_of: dt.date | None = None,
                            tabla: str | None = None) -> DataFrame:
    """Build the analytics tables anew from the stored clean layer, and check what is stored.

    The raw layer is not read. With ``tabla`` only that table is built and the
    others stay as they are. One row per table written: ``tabla``, its
    ``filas`` and ``controles_fallidos``, the failed quality checks that name
    it. The overall verdict, passed only if no check failed, is logged.
    """
    lake = Lake(lake_root)
    layer = AnalyticsLayer(spark, lake, as_of)
    written = [(name, layer.write(name)) for name in ([tabla] if tabla else ANALYTICS_TABLES)]
    report = check_stored_tables(spark, lake)
    failed = quality.failed_checks(report).first()["fallidas"]
    LOG.log(logging.WARNING if failed else logging.INFO, "quality verdict: %s", f"{failed} checks failed" if failed else "passed")
    per_table = report.where(F.col("resultado") == quality.FAILED).groupBy("tabla").agg(
        F.count(F.lit(1)).alias("controles_fallidos"))
    return (spark.createDataFrame(written, "tabla string, filas bigint").join(per_table, "tabla", "left")
            .select("tabla", "filas", F.coalesce("controles_fallidos", F.lit(0)).alias("controles_fallidos")))


def main(argv: list[str] | None = None) -> int:
    """Command line: run the daily refresh and print its report."""
    import argparse

    from vitrina.session import build_session

    parser = argparse.ArgumentParser(description="Run the daily retail refresh.")
    parser.add_argument("--landing", required=True, help="folder holding the raw <table>.parquet sources")
    parser.add_argument("--lake", required=True, help="root of the raw/clean/analytics layers")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                        help="date for member tenure (default: today)")
    parser.add_argument("--fail-on-checks", action="store_true",
                        help="exit with an error when a quality check fails")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        report = daily_refresh(spark, args.landing, args.lake, args.as_of, args.fail_on_checks)
        report.show(100, truncate=False)
    except quality.QualityCheckFailed as failure:
        print(failure)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
