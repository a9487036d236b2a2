"""Time series and ranking reports over the sales fact.

Each one aggregates first (to a store-day, product-store-day or
category-product grain) and only then applies a window, so window partitions
hold at most one row per calendar day or per product, however many sales a
busy store or product has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.expressions import sum_or_zero, year_month


def top_productos_categoria(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest net sales in each category."""
    per_product = (
        fact.join(products.select("art_id", "id_categ_n1"), "art_id")
        .groupBy("id_categ_n1", "art_id")
        .agg(sum_or_zero("vr_venta_neto").alias("ventas_netas"),
             F.sum("qty_vendida").cast("bigint").alias("unidades"))
    )
    w = Window.partitionBy("id_categ_n1").orderBy(F.col("ventas_netas").desc(), F.col("art_id").asc())
    return (
        per_product.withColumn("posicion", F.row_number().over(w))
        .where(F.col("posicion") <= k)
        .select("id_categ_n1", "posicion", "art_id", "ventas_netas", "unidades")
    )


def ventas_acumuladas_tienda(fact: DataFrame) -> DataFrame:
    """Daily net sales per store with the running total since its first sale day."""
    daily = (
        fact.where(F.col("fec_trans").isNotNull())
        .groupBy("id_tienda", "fec_trans")
        .agg(sum_or_zero("vr_venta_neto").alias("ventas_dia"))
    )
    upto = (Window.partitionBy("id_tienda").orderBy("fec_trans")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("ventas_acumuladas",
                            F.sum("ventas_dia").over(upto).cast("decimal(28,2)"))


def media_movil_unidades_7d(fact: DataFrame, days: int = 7) -> DataFrame:
    """Units per product, store and day with the trailing ``days``-calendar-day mean."""
    daily = (
        fact.where(F.col("fec_trans").isNotNull())
        .groupBy("art_id", "id_tienda", "fec_trans")
        .agg(F.sum("qty_vendida").cast("bigint").alias("unidades_dia"))
        .withColumn("_day", F.unix_date("fec_trans"))
    )
    span = (Window.partitionBy("art_id", "id_tienda").orderBy("_day")
            .rangeBetween(-(days - 1), Window.currentRow))
    return daily.select(
        "art_id", "id_tienda", "fec_trans", "unidades_dia",
        (F.coalesce(F.sum("unidades_dia").over(span), F.lit(0)).cast("double")
         / F.lit(float(days))).alias("media_7d"),
    )


def resumen_ventas_cubo(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Net sales by country code, channel and month with every subtotal (a cube)."""
    # The cube copies each row eight times, so it gets the few cells, not the sales.
    base = (
        fact.where(F.col("fec_trans").isNotNull())
        .join(stores.select("id_tienda", "id_pais"), "id_tienda")
        .groupBy("id_pais", "canal_venta", year_month("fec_trans").alias("mes"))
        .agg(sum_or_zero("vr_venta_neto").alias("_net"), F.count(F.lit(1)).alias("_rows"))
    )
    return (
        base.cube("id_pais", "canal_venta", "mes")
        .agg(
            (F.grouping("id_pais") == 1).alias("nivel_pais"),
            (F.grouping("canal_venta") == 1).alias("nivel_canal"),
            (F.grouping("mes") == 1).alias("nivel_mes"),
            sum_or_zero("_net").alias("ventas_netas"),
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("transacciones"),
        )
    )
