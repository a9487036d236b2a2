"""Supply plan: transfers between stores first, purchases for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.operators.windows import DateAnchor
from vitrina.plans.incremental import latest_per_key
from vitrina.plans.inventory import available_stock, latest_stock_snapshot

TRANSFER, PURCHASE = "TRASLADO", "COMPRA"


def plan_abastecimiento(stock: DataFrame, products: DataFrame, stores: DataFrame,
                        snapshot_anchor: DateAnchor | None = None) -> DataFrame:
    """Cover stores below their minimum stock from stores above their maximum, and buy what is missing.

    Within a product and country, takers queue by units lacking and givers by
    units to give, largest first and ties by lower store id; the first taker is
    served by the first giver, each moving on when filled or emptied. Laid end
    to end, the lacking units of the takers and the spare units of the givers
    are two rows of intervals over one line: a transfer is where two of them
    overlap, a purchase the part of a taker that lies beyond the last giver.
    The cuts of both rows are sorted together, so no pair of stores is compared.

    ``stores`` are raw store rows: one without a country, or not listed, only
    buys. A window holds one row per store.
    """
    counts = latest_per_key(latest_stock_snapshot(stock, snapshot_anchor), ["art_id", "id_tienda"], ["id_snapshot"])
    free = available_stock(counts).cast("bigint")
    lacking, spare = F.col("stock_minimo_config") - free, free - F.col("stock_maximo_config")
    countries = stores.select("id_tienda", "id_pais").distinct()
    queues = (
        counts.select("art_id", "id_tienda", (lacking > 0).alias("taker"), F.when(lacking > 0, lacking).otherwise(spare).alias("units"))
        .where("units > 0").join(countries, "id_tienda", "left")
        .where("taker or id_pais is not null"))
    market = Window.partitionBy("art_id", "id_pais")
    queue = (Window.partitionBy("art_id", "id_pais", "taker").orderBy(F.desc("units"), "id_tienda")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = queues.withColumn("end", F.sum("units").over(queue)).select(
        "*", (F.col("end") - F.col("units")).alias("start"),
        F.coalesce(F.sum(F.when(~F.col("taker"), F.col("units"))).over(market), F.lit(0)).alias("given"),
        F.coalesce(F.sum(F.when(F.col("taker"), F.col("units"))).over(market), F.lit(0)).alias("taken"))

    cuts = spans.withColumn("both", F.least("given", "taken")).where("start < both").groupBy(
        "art_id", "id_pais", "both", "start").agg(
        F.max(F.when(F.col("taker"), F.col("id_tienda"))).alias("to"),
        F.max(F.when(~F.col("taker"), F.col("id_tienda"))).alias("from"))
    line = market.orderBy("start")
    transfers = cuts.select(
        "art_id",
        F.last("to", ignorenulls=True).over(line).alias("id_tienda_destino"),
        F.last("from", ignorenulls=True).over(line).alias("id_tienda_origen"),
        F.lit(TRANSFER).alias("tipo"), F.lit(None).cast("bigint").alias("id_proveedor"),
        (F.coalesce(F.lead("start").over(line), F.col("both")) - F.col("start")).alias("unidades"))

    suppliers = products.groupBy("art_id").agg(F.min("id_proveedor").alias("id_proveedor"))
    purchases = spans.where("taker and end > given").join(suppliers, "art_id", "left").select(
        "art_id", F.col("id_tienda").alias("id_tienda_destino"), F.lit(None).cast("bigint").alias("id_tienda_origen"),
        F.lit(PURCHASE).alias("tipo"), "id_proveedor", (F.col("end") - F.greatest("start", "given")).alias("unidades"))
    return transfers.unionByName(purchases)
