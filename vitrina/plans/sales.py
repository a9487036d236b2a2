"""Sales fact and the sales KPI tables built on it.

Every plan joins the (large) sales fact to master tables that the caller has
already hinted for broadcast after a size check, so the fact is never
shuffled for a join; aggregation is partial (map-side) before the one shuffle
on the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.codes import COUNTRY_NAMES
from vitrina.functions.expressions import exact_mean, floor_at, is_true, lookup, not_null, sum_or_zero
from vitrina.operators.windows import DateAnchor, trailing_window

FACT_COLUMNS = (
    "id_trans", "id_miembro", "id_tienda", "art_id", "fec_trans", "hra_trans",
    "qty_vendida", "precio_unitario_venta", "descuento_aplicado", "vr_venta_neto",
    "tipo_pago", "canal_venta", "ind_descuento",
)


def net_value(qty="qty_vendida", price="precio_unitario_venta", discount="descuento_aplicado"):
    """Quantity x unit price - discount (an amount for the row), floored at 0.

    Null when the discount is null. Exact decimal arithmetic.
    """
    gross = F.col(qty) * F.col(price) - F.col(discount)
    return floor_at(gross, 0).cast("decimal(18,2)")


def fact_ventas(sales: DataFrame) -> DataFrame:
    """Sales fact: one row per clean sale, with net value and discount flag."""
    return sales.select(
        "id_trans", "id_miembro", "id_tienda", "art_id", "fec_trans", "hra_trans",
        "qty_vendida", "precio_unitario_venta", "descuento_aplicado",
        net_value().alias("vr_venta_neto"),
        "tipo_pago", "canal_venta",
        is_true(F.col("descuento_aplicado") > 0).alias("ind_descuento"),
    )


def trailing_window_sales(fact: DataFrame, days: int = 90, anchor: DateAnchor | None = None) -> DataFrame:
    """Fact rows of the last ``days`` days up to the latest sale date, both ends included."""
    return trailing_window(fact, "fec_trans", days, anchor)


def with_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row per matching product row (a product listed twice counts twice)."""
    return fact.join(products.select("art_id", "id_categ_n1", "id_proveedor"), "art_id")


def kpi_ventas_diarias(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Daily KPIs per (date, store country code, channel, category)."""
    keys = ["fec_trans", "id_pais", "canal_venta", "id_categ_n1"]
    base = (
        fact.join(products.select("art_id", "id_categ_n1"), "art_id")
        .join(stores.select("id_tienda", "id_pais"), "id_tienda")
    )
    return (
        base.where(not_null(*keys))
        .groupBy(*keys)
        .agg(
            sum_or_zero("vr_venta_neto").alias("ventas_netas"),
            F.sum("qty_vendida").cast("bigint").alias("unidades_vendidas"),
            F.count(F.lit(1)).alias("transacciones"),
            exact_mean("descuento_aplicado").alias("descuento_promedio"),
        )
    )


def vista_dashboard_ejecutivo(fact: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Executive view per (date, country name, store, channel, category)."""
    keys = ["fec_trans", "pais", "id_tienda", "nom_tienda", "canal_venta", "categoria"]
    base = (
        fact.join(products.select("art_id", F.col("id_categ_n1").alias("categoria")), "art_id")
        .join(stores.select("id_tienda", "id_pais", "nom_tienda"), "id_tienda")
        .withColumn("pais", lookup("id_pais", COUNTRY_NAMES))
    )
    agg = (
        base.where(not_null(*keys))
        .groupBy(*keys)
        .agg(
            sum_or_zero("vr_venta_neto").alias("ventas_totales"),
            F.count(F.lit(1)).alias("cantidad_ventas"),
            F.sum("qty_vendida").cast("bigint").alias("unidades_vendidas"),
        )
    )
    return agg.withColumn(
        "ticket_promedio",
        F.col("ventas_totales").cast("double") / F.col("cantidad_ventas").cast("double"))


def ventas_por_segmento(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sale rows, units and net value per (category, supplier, channel)."""
    keys = ["id_categ_n1", "id_proveedor", "canal_venta"]
    return (
        with_category(fact, products)
        .where(not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("transacciones_venta"),
            F.sum("qty_vendida").cast("bigint").alias("unidades_vendidas"),
            sum_or_zero("vr_venta_neto").alias("ventas_netas"),
        )
    )


def sale_hour(hra: str = "hra_trans"):
    """Integer hour of an ``HH:MM:SS`` text; null for anything else."""
    c = F.col(hra)
    valid = c.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(valid, F.substring(c, 1, 2).cast("int"))


def ventas_por_hora(fact: DataFrame) -> DataFrame:
    """Sale rows, net value and units per (channel, hour of day)."""
    return (
        fact.withColumn("hora", sale_hour())
        .groupBy("canal_venta", "hora")
        .agg(
            F.count(F.lit(1)).alias("transacciones"),
            sum_or_zero("vr_venta_neto").alias("ventas_netas"),
            F.sum("qty_vendida").cast("bigint").alias("unidades"),
        )
    )
