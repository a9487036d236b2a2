"""Returns fact, return patterns and return rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.codes import NOT_REPORTED, RETURN_REASONS
from vitrina.functions.expressions import is_true, lookup, not_null, safe_ratio, sum_or_zero
from vitrina.plans.sales import ventas_por_segmento

RETURN_COLUMNS = (
    "id_devolucion", "id_trans_origen", "art_id", "id_tienda", "fec_devolucion",
    "qty_devuelta", "motivo_cod", "canal_devolucion", "estado_devolucion", "vr_reembolso",
)
RETURNS_FACT_COLUMNS = RETURN_COLUMNS + (
    "precio_unitario_venta", "canal_venta", "id_categ_n1", "id_proveedor", "razon_social",
    "motivo_desc", "vr_devolucion_estimado",
)


def fact_devoluciones(returns: DataFrame, sales: DataFrame, products: DataFrame,
                      suppliers: DataFrame) -> DataFrame:
    """Each clean return with its sale's price and channel and its own product's supplier.

    The sale side is a shuffle join on the sale id (both sides are facts);
    product and supplier are broadcast lookups. A sale id sent twice doubles
    the return, as an equi-join does; a return without sale keeps one row.
    """
    sale_side = sales.select(F.col("id_trans").alias("id_trans_origen"),
                             "precio_unitario_venta", "canal_venta")
    joined = (
        returns.join(sale_side, "id_trans_origen", "left")
        .join(products.select("art_id", "id_categ_n1", "id_proveedor"), "art_id", "left")
        .join(suppliers.select("id_proveedor", "razon_social"), "id_proveedor", "left")
    )
    return joined.select(
        *RETURN_COLUMNS,
        "precio_unitario_venta", "canal_venta", "id_categ_n1", "id_proveedor", "razon_social",
        lookup("motivo_cod", RETURN_REASONS, NOT_REPORTED).alias("motivo_desc"),
        (F.col("qty_devuelta") * F.col("precio_unitario_venta"))
        .cast("decimal(18,2)").alias("vr_devolucion_estimado"),
    )


def kpi_devoluciones_patrones(returns_fact: DataFrame, fact: DataFrame,
                              products: DataFrame) -> DataFrame:
    """Returns per (reason, category, supplier, return channel) against sales of the same cell.

    The return channel is matched to the sales channel. Sales totals repeat
    across reasons and must not be summed over rows.
    """
    keys = ["motivo_desc", "id_categ_n1", "id_proveedor", "razon_social", "canal_devolucion"]
    returned = (
        returns_fact.where(not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("devoluciones"),
            F.sum("qty_devuelta").cast("bigint").alias("unidades_devueltas"),
            sum_or_zero("vr_devolucion_estimado").alias("valor_devolucion"),
        )
    )
    sold = ventas_por_segmento(fact, products).withColumnRenamed("canal_venta", "canal_devolucion")
    out = returned.join(sold, ["id_categ_n1", "id_proveedor", "canal_devolucion"], "left")
    return out.select(
        *keys, "devoluciones", "unidades_devueltas", "valor_devolucion",
        "transacciones_venta", "unidades_vendidas", "ventas_netas",
        safe_ratio("unidades_devueltas", "unidades_vendidas", 0.0).alias("tasa_devolucion_unidades"),
    )


def tasa_devolucion_tienda(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Units sold, units returned and return rate per store.

    Stores with only sales or only returns are kept (full outer join of the
    two per-store aggregates, each already reduced to one row per store).
    """
    sold = fact.groupBy("id_tienda").agg(F.sum("qty_vendida").cast("bigint").alias("_v"))
    back = returns.groupBy("id_tienda").agg(F.sum("qty_devuelta").cast("bigint").alias("_d"))
    both = sold.join(back, "id_tienda", "full")
    vendidas = F.coalesce(F.col("_v"), F.lit(0)).cast("bigint")
    devueltas = F.coalesce(F.col("_d"), F.lit(0)).cast("bigint")
    return both.select(
        "id_tienda",
        vendidas.alias("unidades_vendidas"),
        devueltas.alias("unidades_devueltas"),
        safe_ratio(devueltas, vendidas, None).alias("tasa"),
    )


REJECTED = "Rechazada"


def auditoria_devoluciones(returns: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales whose returns do not fit them, with one flag per kind of misfit.

    ``returns`` are clean returns, of which rejected ones are left out; ``fact``
    are sales fact rows, several for a sale that was sent again. Flags: no such
    sale, more units or more money back than sold, a product that is on none of
    the sale's rows, and a return dated before the sale. Returns and sales are
    stacked and grouped, first by sale and product and then by sale, so a sale
    with very many returns is reduced before the shuffle and no join is needed.
    """
    back = returns.where(F.col("estado_devolucion") != REJECTED).select(
        F.col("id_trans_origen").alias("id"), "art_id", F.lit(1).alias("_back"), F.lit(0).alias("_sold"),
        F.col("qty_devuelta").alias("_back_units"), F.col("vr_reembolso").alias("_refund"), F.col("fec_devolucion").alias("_back_day"))
    sold = fact.select(
        F.col("id_trans").alias("id"), "art_id", F.lit(0).alias("_back"), F.lit(1).alias("_sold"),
        F.col("qty_vendida").alias("_sold_units"), F.col("vr_venta_neto").alias("_paid"), F.col("fec_trans").alias("_sold_day"))

    def totals() -> list:
        return [F.sum(c).alias(c) for c in ("_back", "_sold", "_back_units", "_refund")] + [
            F.max(c).alias(c) for c in ("_sold_units", "_paid")] + [F.min(c).alias(c) for c in ("_back_day", "_sold_day")]

    by_product = back.unionByName(sold, allowMissingColumns=True).groupBy("id", "art_id").agg(*totals())
    stranger = F.max((F.col("_back") > 0) & (F.col("_sold") == 0)).alias("_stranger")
    by_sale = by_product.groupBy("id").agg(*totals(), stranger).where("_back > 0")
    has_sale = F.col("_sold") > 0
    refund = F.coalesce(F.col("_refund"), F.lit(0)).cast("decimal(28,2)")
    return by_sale.select(
        F.col("id").alias("id_trans_origen"),
        F.col("_back").alias("devoluciones"),
        F.col("_back_units").alias("unidades_devueltas"),
        F.col("_sold_units").alias("unidades_vendidas"),
        refund.alias("reembolso"),
        F.col("_paid").alias("valor_pagado"),
        (~has_sale).alias("sin_venta"),
        is_true(F.col("_back_units") > F.col("_sold_units")).alias("exceso_unidades"),
        is_true(refund > F.col("_paid")).alias("exceso_reembolso"),
        (has_sale & F.col("_stranger")).alias("otro_producto"),
        is_true(F.col("_back_day") < F.col("_sold_day")).alias("antes_de_venta"),
    ).where("sin_venta or exceso_unidades or exceso_reembolso or otro_producto or antes_de_venta")
