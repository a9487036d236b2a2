"""Stock counts against what was sold in between: unexplained differences, sales lost to stock-outs.

Counts, sales and returns are first added up by product, store and day. The windows
then run over the days of one product in one store, whatever the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.expressions import floor_at

PLACE = ["art_id", "id_tienda"]
REJECTED = "Rechazada"


def _counted(stock: DataFrame, quantity: Column) -> DataFrame:
    """The last count of each product, store and day for which ``quantity`` is known."""
    return (
        stock.select(*PLACE, F.col("fec_snapshot").alias("fecha"), "id_snapshot", quantity.cast("bigint").alias("contado"))
        .where("contado is not null").groupBy(*PLACE, "fecha").agg(F.max_by("contado", "id_snapshot").alias("contado"))
    )


def _by_day(rows: DataFrame, day: str, quantity: str, name: str) -> DataFrame:
    return rows.where(F.col(day).isNotNull()).groupBy(*PLACE, F.col(day).alias("fecha")).agg(
        F.coalesce(F.sum(quantity), F.lit(0)).cast("bigint").alias(name))


def conciliacion_inventario(stock: DataFrame, fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Each count against the one before it, less the units sold and plus those returned since.

    A negative ``diferencia`` is units that vanished, a positive one units that
    arrived unrecorded. Rejected returns stay with the customer. The first count of
    a product in a store has nothing to be compared with and gives no row.
    """
    accepted = returns.where(~F.col("estado_devolucion").eqNullSafe(REJECTED))
    days = (
        _counted(stock, F.col("stock_fisico"))
        .join(_by_day(fact, "fec_trans", "qty_vendida", "vendidas"), [*PLACE, "fecha"], "full")
        .join(_by_day(accepted, "fec_devolucion", "qty_devuelta", "devueltas"), [*PLACE, "fecha"], "full")
    )
    in_order = Window.partitionBy(*PLACE).orderBy("fecha")
    totals = days.select(*PLACE, "fecha", "contado", *(
        F.sum(F.coalesce(c, F.lit(0))).over(in_order).alias(c) for c in ("vendidas", "devueltas"))).where("contado is not null")
    before = F.lag(F.struct("fecha", "contado", "vendidas", "devueltas")).over(in_order)
    sold, returned = F.col("vendidas") - F.col("antes.vendidas"), F.col("devueltas") - F.col("antes.devueltas")
    return totals.withColumn("antes", before).where("antes is not null").select(
        *PLACE, F.col("fecha").alias("fec_snapshot"), F.col("antes.fecha").alias("fec_anterior"),
        F.col("antes.contado").alias("stock_anterior"), F.col("contado").alias("stock_fisico"),
        sold.alias("unidades_vendidas"), returned.alias("unidades_devueltas"),
        (F.col("contado") - (F.col("antes.contado") - sold + returned)).alias("diferencia"))


def ventas_perdidas_quiebre(stock: DataFrame, fact: DataFrame, days: int = 14) -> DataFrame:
    """Units that each stock-out cost: usual sales for as long as it lasted, less what was sold.

    A stock-out lasts from the first count without available stock to the next
    count with some, or to the table's latest count. Usual sales are those of the
    ``days`` before it.
    """
    latest = stock.agg(F.max("fec_snapshot")).scalar()
    available = floor_at(F.col("stock_fisico") + F.col("stock_transito") - F.col("stock_reservado"), 0)
    by_day = _counted(stock, available).join(
        _by_day(fact, "fec_trans", "qty_vendida", "vendidas"), [*PLACE, "fecha"], "full").withColumns({
            "vendidas": F.coalesce("vendidas", F.lit(0)), "dia": F.unix_date("fecha"), "ultima": latest})

    place = Window.partitionBy(*PLACE)
    in_order = place.orderBy("dia")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    # Units sold up to a day; those before the day stock came back are read from that day's row.
    seen = by_day.withColumn("hasta", F.sum("vendidas").over(in_order)).withColumns({
        "previo": F.last("contado", ignorenulls=True).over(earlier),
        "recientes": F.sum("vendidas").over(in_order.rangeBetween(-days, 0)),
        "repuesto": F.first(F.when(F.col("contado") > 0, F.struct("fecha", (F.col("hasta") - F.col("vendidas")).alias("antes"))),
                            ignorenulls=True).over(later),
        "antes_del_fin": F.sum(F.when(F.col("fecha") < F.col("ultima"), F.col("vendidas")).otherwise(0)).over(place)})
    sold = F.when(F.col("repuesto").isNotNull(), F.col("repuesto.antes") - F.col("hasta")).when(
        F.col("fecha") < F.col("ultima"), F.col("antes_del_fin") - F.col("hasta")).otherwise(0)
    return (
        seen.where("contado = 0 and coalesce(previo, 1) > 0")
        .select(*PLACE, F.col("fecha").alias("inicio"), F.col("repuesto.fecha").alias("fin"),
                F.date_diff(F.coalesce("repuesto.fecha", "ultima"), "fecha").alias("dias"),
                (F.col("recientes") / F.lit(float(days))).alias("consumo_diario"), sold.cast("bigint").alias("unidades_vendidas"))
        .withColumn("unidades_perdidas", F.greatest(F.col("consumo_diario") * F.col("dias") - F.col("unidades_vendidas"), F.lit(0.0)))
    )
