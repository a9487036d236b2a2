"""Stock coverage, stock-out risk and stock level reports.

Consumption is anchored on the latest sale date and stock on the latest
snapshot date; the two anchors are independent scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.expressions import floor_at, is_true
from vitrina.operators.windows import DateAnchor, latest_snapshot, trailing_window

STOCK_COLUMNS = (
    "id_snapshot", "art_id", "id_tienda", "fec_snapshot", "stock_fisico", "stock_transito",
    "stock_reservado", "stock_minimo_config", "stock_maximo_config",
)

# Coverage reported for rows without recent consumption.
NO_CONSUMPTION_COVERAGE = 999.0


def consumo_promedio_diario(fact: DataFrame, days: int = 14, anchor: DateAnchor | None = None) -> DataFrame:
    """Units per (product, store) over the trailing ``days`` window, / ``days``.

    The window has ``days + 1`` dates but the divisor is ``days``; it ends at
    ``anchor`` (default: the latest sale date of ``fact``).
    """
    return (
        trailing_window(fact, "fec_trans", days, anchor)
        .groupBy("art_id", "id_tienda")
        .agg(F.sum("qty_vendida").cast("bigint").alias("unidades"))
        .withColumn("promedio", F.col("unidades").cast("double") / F.lit(float(days)))
    )


def latest_stock_snapshot(stock: DataFrame, anchor: DateAnchor | None = None) -> DataFrame:
    """Clean stock rows of the single latest snapshot date of the table (or ``anchor``)."""
    return latest_snapshot(stock, "fec_snapshot", anchor)


def fact_inventario(stock: DataFrame, fact: DataFrame, products: DataFrame,
                    suppliers: DataFrame, days: int = 14, horizon: int = 7,
                    sale_anchor: DateAnchor | None = None,
                    snapshot_anchor: DateAnchor | None = None) -> DataFrame:
    """Latest stock rows with consumption rate, coverage, projection and alert.

    Stock rows are those of the table's single latest snapshot date; the
    consumption window is anchored on the latest sale date. Both anchors
    can be given (for instance computed on the raw tables).
    """
    return stock_risk(latest_stock_snapshot(stock, snapshot_anchor),
                      consumo_promedio_diario(fact, days, sale_anchor),
                      products, suppliers, horizon)


def stock_risk(stock_rows: DataFrame, consumption: DataFrame, products: DataFrame,
               suppliers: DataFrame, horizon: int = 7) -> DataFrame:
    """Coverage, projection and stock-out alert of the given stock rows.

    ``consumption`` has one row per (art_id, id_tienda) with the daily rate
    in ``promedio``. Doubles follow one fixed order of operations (rate
    first, then coverage) so that the alert boundary is reproducible.
    """
    rate = consumption.select("art_id", "id_tienda", F.col("promedio").alias("_rate"))
    joined = (
        stock_rows
        .join(rate, ["art_id", "id_tienda"], "left")
        .join(products.select("art_id", "id_proveedor", "id_categ_n1"), "art_id", "left")
        .join(suppliers.select("id_proveedor", F.col("tiempo_repo_dias").alias("_lead"),
                               "razon_social"), "id_proveedor", "left")
    )
    rate_c = F.coalesce(F.col("_rate"), F.lit(0.0))
    lead = F.coalesce(F.col("_lead").cast("double"), F.lit(0.0))
    available = floor_at(
        F.col("stock_fisico") + F.col("stock_transito") - F.col("stock_reservado"), 0
    ).cast("bigint")
    step1 = joined.select(
        *STOCK_COLUMNS,
        rate_c.alias("promedio_consumo_14dias"),
        "id_proveedor", "id_categ_n1",
        lead.alias("tiempo_repo_dias"),
        "razon_social",
        available.alias("stock_disponible"),
    )
    r = F.col("promedio_consumo_14dias")
    avail = F.col("stock_disponible")
    lead_c = F.col("tiempo_repo_dias")
    coverage = F.when(r > 0, avail.cast("double") / r).otherwise(F.lit(NO_CONSUMPTION_COVERAGE))
    step2 = step1.select(
        "*",
        coverage.alias("cobertura_dias"),
        (r * F.lit(float(horizon))).alias("demanda_estimada_7dias"),
        (r * lead_c).alias("demanda_durante_reabastecimiento"),
        (avail.cast("double") - r * F.lit(float(horizon))).alias("stock_proyectado_7dias"),
        F.greatest(lead_c, F.lit(float(horizon))).alias("dias_umbral_riesgo"),
    )
    alert = is_true((F.col("cobertura_dias") <= F.col("dias_umbral_riesgo")) & (r > 0))
    return step2.select(
        "*",
        alert.alias("alerta_quiebre_7dias"),
        alert.alias("alerta_quiebre"),
        (avail - F.col("stock_minimo_config")).alias("diferencia_stock_minimo"),
    )


def referencias_riesgo_quiebre_7d(inventory: DataFrame) -> DataFrame:
    """Alerted inventory rows, lowest coverage first, then lowest projected stock.

    The snapshot id breaks remaining ties, so the order is reproducible.
    """
    return (inventory.where(F.col("alerta_quiebre_7dias"))
            .orderBy(F.col("cobertura_dias").asc(), F.col("stock_proyectado_7dias").asc(),
                     F.col("id_snapshot").asc()))


def stock_bajo_minimo(inventory: DataFrame) -> DataFrame:
    """Latest stock rows whose available stock is below the configured minimum."""
    return inventory.where(F.col("diferencia_stock_minimo") < 0).select(
        "id_snapshot", "art_id", "id_tienda", "stock_disponible", "stock_minimo_config",
        (F.col("stock_minimo_config") - F.col("stock_disponible")).alias("faltante"),
        "alerta_quiebre",
    )


def sobrestock(inventory: DataFrame) -> DataFrame:
    """Latest stock rows whose available stock exceeds the configured maximum."""
    return inventory.where(F.col("stock_disponible") > F.col("stock_maximo_config")).select(
        "id_snapshot", "art_id", "id_tienda", "stock_disponible", "stock_maximo_config",
        (F.col("stock_disponible") - F.col("stock_maximo_config")).alias("exceso"),
        "cobertura_dias",
    )


def alertas_por_proveedor(inventory: DataFrame) -> DataFrame:
    """Stock-out alerts of the latest count rolled up per supplier.

    One row per supplier with at least one alerted row: alerted rows
    (``referencias``), distinct stores, the units missing to cover the 7-day
    demand (sum of the negative part of the projected stock), the lowest
    coverage and the supplier's lead time. Rows of products without a known
    supplier are left out.
    """
    alerted = inventory.where(F.col("alerta_quiebre_7dias") & F.col("id_proveedor").isNotNull())
    shortfall = F.greatest(F.lit(0.0), -F.col("stock_proyectado_7dias"))
    return alerted.groupBy("id_proveedor", "razon_social").agg(
        F.count(F.lit(1)).alias("referencias"),
        F.countDistinct("id_tienda").alias("tiendas"),
        F.sum(shortfall).alias("faltante_7dias"),
        F.min("cobertura_dias").alias("cobertura_minima"),
        F.max("tiempo_repo_dias").alias("tiempo_repo_dias"),
    )


def available_stock(stock: DataFrame) -> Column:
    """Physical + in transit - reserved, floored at 0; null when on-hand is null."""
    return floor_at(F.col("stock_fisico") + F.col("stock_transito") - F.col("stock_reservado"), 0)


def rotacion_inventario(stock: DataFrame, fact: DataFrame, days: int = 30,
                        sale_anchor: DateAnchor | None = None) -> DataFrame:
    """Inventory turnover per (product, store) over the last ``days`` days.

    The period is the ``days`` dates up to the latest sale date. For each
    pair with at least one stock count in the period: ``conteos`` counts,
    ``stock_medio`` = mean available stock over those counts (null on-hand
    left out), ``unidades`` = units sold in the period (0 if none),
    ``rotacion`` = units / mean stock (null when the mean is 0 or unknown)
    and ``dias_inventario`` = days / turnover (null when turnover is 0 or null).
    """
    anchor = DateAnchor(fact, "fec_trans") if sale_anchor is None else sale_anchor
    start, end = anchor.minus(days - 1), anchor.day()
    counts = (
        stock.where((F.col("fec_snapshot") >= start) & (F.col("fec_snapshot") <= end))
        .groupBy("art_id", "id_tienda")
        .agg(F.count(F.lit(1)).alias("conteos"),
             F.avg(available_stock(stock).cast("double")).alias("stock_medio"))
    )
    sold = (
        fact.where((F.col("fec_trans") >= start) & (F.col("fec_trans") <= end))
        .groupBy("art_id", "id_tienda")
        .agg(F.sum("qty_vendida").cast("bigint").alias("_u"))
    )
    units = F.coalesce(F.col("_u"), F.lit(0)).cast("bigint")
    turnover = F.when(F.col("stock_medio") > 0, units.cast("double") / F.col("stock_medio"))
    return (
        counts.join(sold, ["art_id", "id_tienda"], "left")
        .select("art_id", "id_tienda", "conteos", "stock_medio", units.alias("unidades"),
                turnover.alias("rotacion"))
        .withColumn("dias_inventario",
                    F.when(F.col("rotacion") > 0, F.lit(float(days)) / F.col("rotacion")))
    )
