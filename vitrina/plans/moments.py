"""What a sale or a store looked like at a moment: stock when a sale was made, unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.expressions import floor_at

WEEKS = 8  # same weekdays that tell what is usual


def stock_al_vender(fact: DataFrame, stock: DataFrame) -> DataFrame:
    """Each sale with the last count of its product and store before the day of the sale.

    A count serves every sale up to the next one, so it is looked up once for each
    day with sales of a product in a store. These days, not the sales, are put in
    order; sales then meet their day in an equi-join, and a product that sells
    everywhere is spread over its days and stores. Sales without a date or an
    earlier count stay, without a count.
    """
    place = ["art_id", "id_tienda"]
    available = floor_at(F.col("stock_fisico") + F.col("stock_transito") - F.col("stock_reservado"), 0).cast("bigint")
    counts = stock.groupBy(*place, F.col("fec_snapshot").alias("fec_trans")).agg(
        F.max_by(F.struct("id_snapshot", "fec_snapshot", available.alias("stock_disponible")), "id_snapshot").alias("_count"))
    days = fact.where(F.col("fec_trans").isNotNull()).select(*place, "fec_trans", F.lit(True).alias("_sold")).distinct()
    before = Window.partitionBy(*place).orderBy("fec_trans").rowsBetween(Window.unboundedPreceding, -1)
    known = (
        counts.join(days, [*place, "fec_trans"], "full")
        .withColumn("_last", F.last("_count", ignorenulls=True).over(before))
        .where(F.col("_sold") & F.col("_last").isNotNull()).select(*place, "fec_trans", "_last.*")
    )
    return fact.join(known, [*place, "fec_trans"], "left").select(
        "id_trans", *place, "fec_trans", "qty_vendida", "id_snapshot", "fec_snapshot", "stock_disponible",
        F.date_diff("fec_trans", "fec_snapshot").alias("dias_desde_conteo"),
        (F.col("stock_disponible") >= F.col("qty_vendida")).alias("suficiente"))


def _median(values: Column) -> Column:
    """The mean of the middle two of ``WEEKS`` numbers."""
    ordered = F.array_sort(values)
    return (ordered[WEEKS // 2 - 1] + ordered[WEEKS // 2]) / F.lit(2.0)


def alarmas_ventas_tienda(fact: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Days on which a store recorded far fewer sales than on the same weekday before.

    What is usual is the median of the last eight same weekdays; how far a day may fall
    below it follows from the median deviation on those days, and at least from the
    chance variation of a count. Only drops raise an alarm. Sales are counted by day
    first, so the window holds one row per store and day.
    """
    daily = fact.where(F.col("fec_trans").isNotNull()).groupBy("id_tienda", F.col("fec_trans").alias("fecha")).agg(
        F.count("*").alias("ventas"))
    last = daily.agg(F.max("fecha")).scalar()
    calendar = daily.groupBy("id_tienda").agg(F.min("fecha").alias("_first")).select(
        "id_tienda", F.explode(F.sequence("_first", last)).alias("fecha"))
    every = calendar.join(daily, ["id_tienda", "fecha"], "left").withColumn("ventas", F.coalesce("ventas", F.lit(0)))
    by_day = Window.partitionBy("id_tienda").orderBy("fecha")
    earlier = F.array(*(F.lag("ventas", 7 * week).over(by_day) for week in range(1, WEEKS + 1)))
    judged = (
        every.withColumn("_earlier", earlier).where(F.col("_earlier")[WEEKS - 1].isNotNull())
        .withColumn("habitual", _median(F.col("_earlier")))
        .withColumn("desviacion", _median(F.transform("_earlier", lambda n: F.abs(n - F.col("habitual")))))
    )
    room = deviations * F.greatest("desviacion", F.sqrt("habitual"))
    return judged.withColumn("minimo_esperado", F.greatest(F.col("habitual") - room, F.lit(0.0))).select(
        "id_tienda", "fecha", "ventas", "habitual", "desviacion", "minimo_esperado",
        (F.col("ventas") < F.col("minimo_esperado")).alias("alarma"))
