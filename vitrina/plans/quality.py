"""Data quality checks over the analytics tables, and the sales volume alert.

Each check is a one-row aggregate over its table (or a schema lookup); the
checks are unioned into one small report, evaluated lazily like any other
DataFrame. A null fails a value test and an empty table passes it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED, FAILED = "PASSED", "FAILED"
DEFAULT_MIN_SALES_ROWS = 900_000
MIN_RFM_SEGMENTS = 5


class QualityCheckFailed(RuntimeError):
    """A quality check failed in a run that must stop then."""


def _rows() -> Column:
    return F.count(F.lit(1))


def _all(pred: Column) -> Column:
    """Every row satisfies ``pred``; a null counts as a violation."""
    return F.count_if(~F.coalesce(pred, F.lit(False))) == 0


# (check, table, condition): an aggregate over the table, or the name of a column it must have.
CHECKS = (
    ("fact_ventas no vacía", "fact_ventas", lambda: _rows() > 0),
    ("dim_productos no vacía", "dim_productos", lambda: _rows() > 0),
    ("vr_venta_neto no negativo", "fact_ventas", lambda: _all(F.col("vr_venta_neto") >= 0)),
    ("alerta_quiebre existe", "fact_inventario", "alerta_quiebre"),
    ("tiempo de reabastecimiento existe", "fact_inventario", "tiempo_repo_dias"),
    ("riesgo quiebre 7d creado", "referencias_riesgo_quiebre_7d", lambda: _rows() >= 0),
    ("segmento_rfm existe", "fact_rfm_clientes", "segmento_rfm"),
    ("RFM tiene minimo cinco segmentos", "fact_rfm_clientes",
     lambda: F.countDistinct("segmento_cliente") >= MIN_RFM_SEGMENTS),
    ("conversion por canal y categoria existe", "kpi_conversion_canal_categoria", lambda: _rows() > 0),
    ("tasa_conversion no negativa", "kpi_conversion_canal_categoria", lambda: _all(F.col("tasa_conversion") >= 0)),
    ("tasa_conversion menor o igual a 1", "kpi_conversion_canal_categoria",
     lambda: _all(F.col("tasa_conversion") <= 1)),
    ("devoluciones por patron existe", "kpi_devoluciones_patrones", lambda: _rows() > 0),
    ("dashboard ejecutivo existe", "vista_dashboard_ejecutivo", lambda: _rows() > 0),
)
UNIQUE_SALES = "id_trans único"


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The fourteen checks, each PASSED or FAILED.

    ``tables`` maps the names of analytics tables to DataFrames. The checks of
    a table that is not among them are FAILED.
    """
    spark = next(iter(tables.values())).sparkSession
    known: list[tuple[str, str, str]] = []  # decided without reading rows
    rows = []

    def add(df: DataFrame, check: str, table: str, ok: Column) -> None:
        rows.append(df.agg(ok.alias("_ok")).select(
            F.lit(check).alias("check"), F.lit(table).alias("tabla"),
            F.when(F.col("_ok"), F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("resultado")))

    for check, table, condition in CHECKS:
        if table not in tables:
            known.append((check, table, FAILED))
        elif isinstance(condition, str):
            known.append((check, table, PASSED if condition in tables[table].columns else FAILED))
        else:
            add(tables[table], check, table, condition())
    if "fact_ventas" in tables:
        # Two null ids are duplicates too; counted by grouping on the id.
        repeated = tables["fact_ventas"].groupBy("id_trans").agg(_rows().alias("_n")).where("_n > 1")
        add(repeated, UNIQUE_SALES, "fact_ventas", _rows() == 0)
    else:
        known.append((UNIQUE_SALES, "fact_ventas", FAILED))
    return reduce(DataFrame.unionByName, rows, spark.createDataFrame(known, "check string, tabla string, resultado string"))


def failed_checks(report: DataFrame) -> DataFrame:
    """One row with the number of FAILED checks (0 means the verdict is passed)."""
    return report.agg(F.count_if(F.col("resultado") == FAILED).cast("bigint").alias("fallidas"))


def volume_alert(fact: DataFrame, threshold: int = DEFAULT_MIN_SALES_ROWS) -> DataFrame:
    """Warn when the sales fact holds fewer than ``threshold`` rows."""
    return fact.agg(F.count(F.lit(1)).alias("filas")).select(
        "filas",
        F.lit(threshold).cast("bigint").alias("umbral"),
        (F.col("filas") < F.lit(threshold)).alias("alerta"),
        F.lit("warning").alias("severidad"),
    )
