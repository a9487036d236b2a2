"""Streaming jobs over file streams of the raw sources.

Each job reads a folder of Parquet files as a stream (files in arrival
order, ``max_files`` per micro-batch), keeps its state in a checkpoint folder
and writes through an idempotent sink, so stopping and restarting at any
point gives the same final tables. ``run_to_end`` processes everything
available and stops (``availableNow``); the same queries run continuously
with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina import schemas as S
from vitrina.plans import conversion, incremental, returns, sales
from vitrina.sources.landing import exists
from vitrina.streaming.sinks import (
    BATCH_ID,
    TEXT_NULLS,
    append_new_rows,
    read_clean,
    write_batch_output,
)


def file_stream(spark: SparkSession, folder: str, table: str, max_files: int = 1) -> DataFrame:
    """A stream of the rows of the Parquet files arriving in ``folder``."""
    return (spark.readStream.schema(S.SOURCE_SCHEMAS[table])
            .option("maxFilesPerTrigger", str(max_files)).parquet(folder))


def run_to_end(stream: DataFrame, checkpoint: str,
               per_batch: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink: Callable | None = None,
               interval: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a checkpoint folder.

    Without ``interval`` all available input is processed and the query
    stops (``availableNow``); with an interval such as ``"1 minute"`` the
    query keeps running with that processing-time trigger and is returned
    running.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.foreachBatch(per_batch) if per_batch else sink(writer)
    if interval:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Clean sales --------------------------------------------------------------

def keep_clean_sales(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Append each micro-batch's new distinct sale rows, text filled, to ``table``.

    Exact copies are dropped across batches (however late they arrive); rows
    that share only the sale id all stay. The table is partitioned by date.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(spark, batch, table, "fec_trans", batch_id)

    return run_to_end(stream, checkpoint, per_batch, interval=interval)


def read_clean_sales(spark: SparkSession, table: str) -> DataFrame:
    return read_clean(spark, table, [f.name for f in S.SOURCE_SCHEMAS[S.SALES].fields]) \
        .withColumn("fec_trans", F.col("fec_trans").cast("date"))


# Daily sales KPIs -----------------------------------------------------------

def keep_daily_kpi(spark: SparkSession, stream: DataFrame, products: DataFrame, stores: DataFrame,
                   sales_table: str, kpi_table: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Maintain the daily sales KPI table from the sales stream.

    Each batch adds its new distinct rows to the clean sales table, then the
    dates those rows touch (late rows included) are recomputed from the
    stored rows of those dates and rewritten; other dates are untouched.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = append_new_rows(spark, batch, sales_table, "fec_trans", batch_id)
        dates = fresh.select("fec_trans").distinct()
        incremental.refresh_daily_kpi(spark, kpi_table, sales_table, dates, products, stores)

    return run_to_end(stream, checkpoint, per_batch, interval=interval)


KPI_COLUMNS = ["fec_trans", "id_pais", "canal_venta", "id_categ_n1", "ventas_netas",
               "unidades_vendidas", "transacciones", "descuento_promedio"]


def read_daily_kpi(spark: SparkSession, kpi_table: str) -> DataFrame:
    return (spark.read.parquet(kpi_table).select(*KPI_COLUMNS)
            .withColumn("fec_trans", F.col("fec_trans").cast("date")))


# Latest stock count ---------------------------------------------------------

STOCK_KEYS = ["art_id", "id_tienda"]


def keep_latest_stock(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
                      interval: str | None = None) -> StreamingQuery:
    """Keep the latest count (date, then snapshot id) of every product and store.

    A streaming aggregation holds one state row per (product, store); each
    batch's updated keys are merged into a table bucketed by key, so an older
    count arriving late never replaces a newer one.
    """
    cols = [f.name for f in S.SOURCE_SCHEMAS[S.STOCK].fields]
    rest = [c for c in cols if c not in STOCK_KEYS]
    latest = (stream.groupBy(*STOCK_KEYS)
              .agg(F.max_by(F.struct(*rest), F.struct("fec_snapshot", "id_snapshot")).alias("_l"))
              .select(*STOCK_KEYS, *[F.col(f"_l.{c}").alias(c) for c in rest])
              .select(*cols))

    def per_batch(batch: DataFrame, _epoch: int) -> None:
        if exists(spark, table):
            incremental.merge_into_keyed_table(spark, table, batch, STOCK_KEYS)
        else:
            incremental.create_keyed_table(batch, table, STOCK_KEYS)

    return run_to_end(latest, checkpoint, per_batch, output_mode="update", interval=interval)


def read_latest_stock(spark: SparkSession, table: str) -> DataFrame:
    return incremental.read_keyed_table(spark, table, [f.name for f in S.SOURCE_SCHEMAS[S.STOCK].fields])


# Enriched returns -----------------------------------------------------------

def keep_enriched_returns(spark: SparkSession, stream: DataFrame, sales_clean: DataFrame,
                          products: DataFrame, suppliers: DataFrame, seen_table: str,
                          fact_table: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Enrich each new return with its sale, product and supplier as it lands.

    Exact copies of a return are emitted once; the enrichment is a
    stream-static join against the complete sales, product and supplier
    tables, stored as that batch's part of the returns fact.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = append_new_rows(spark, batch, seen_table, "fec_devolucion", batch_id).drop(TEXT_NULLS)
        enriched = returns.fact_devoluciones(fresh, sales_clean, products, suppliers)
        write_batch_output(enriched, fact_table, batch_id)

    return run_to_end(stream, checkpoint, per_batch, interval=interval)


def read_enriched_returns(spark: SparkSession, fact_table: str) -> DataFrame:
    return spark.read.parquet(fact_table).select(*returns.RETURNS_FACT_COLUMNS)


# Channel conversion ---------------------------------------------------------

CELL_KEYS = ["canal", "categoria", "id_miembro"]


def keep_conversion(spark: SparkSession, visits: DataFrame, sales_stream: DataFrame,
                    products: DataFrame, seen_visits: str, seen_sales: str, cells_table: str,
                    checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Maintain per (channel, category, member) visit and purchase totals from two streams.

    Both streams are unioned with a tag, so they may interleave in any way.
    New distinct rows of each batch are aggregated to the member-cell grain
    and stored as that batch's totals; the conversion KPI sums the batches
    per member and cell, so a member who bought before their visit arrived
    still converts. ``compact_conversion`` folds the batches together.
    """
    v = visits.select(F.lit("v").alias("_kind"), *[F.col(c) for c in visits.columns])
    s = sales_stream.select(F.lit("s").alias("_kind"), *[F.col(c) for c in sales_stream.columns])
    tagged = v.unionByName(s, allowMissingColumns=True)
    visit_cols, sale_cols = visits.columns, sales_stream.columns

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new_v = append_new_rows(spark, batch.where(F.col("_kind") == "v").select(*visit_cols),
                                seen_visits, "fec_visita", batch_id).drop(TEXT_NULLS)
        new_s = append_new_rows(spark, batch.where(F.col("_kind") == "s").select(*sale_cols),
                                seen_sales, "fec_trans", batch_id).drop(TEXT_NULLS)
        delta = conversion.member_cell_totals(new_v, sales.fact_ventas(new_s), products)
        write_batch_output(delta, cells_table, batch_id)

    return run_to_end(tagged, checkpoint, per_batch, interval=interval)


def member_cells(batches: DataFrame) -> DataFrame:
    """Per (channel, category, member) totals summed over stored batches."""
    return (batches.groupBy(*CELL_KEYS)
            .agg(F.sum("_visits").cast("bigint").alias("_visits"),
                 F.sum("_sales").cast("bigint").alias("_sales"),
                 F.sum("_net").cast("decimal(28,2)").alias("_net")))


def read_conversion(spark: SparkSession, cells_table: str) -> DataFrame:
    return conversion.conversion_from_member_cells(member_cells(spark.read.parquet(cells_table)))


def compact_conversion(spark: SparkSession, cells_table: str) -> None:
    """Fold the stored batches into one partition; run while the stream is stopped.

    The last batch keeps its own partition: a restarted stream may apply it
    again, and then has to replace it.
    """
    stored = spark.read.parquet(cells_table)
    last = stored.agg(F.max(BATCH_ID)).first()[0]
    folded = member_cells(stored.where(F.col(BATCH_ID) != last)).withColumn(BATCH_ID, F.lit(-1).cast("long"))
    folded.unionByName(stored.where(F.col(BATCH_ID) == last).withColumn(BATCH_ID, F.col(BATCH_ID).cast("long"))).checkpoint(eager=True).write.mode("overwrite").partitionBy(BATCH_ID).parquet(cells_table)


# Daily totals with a watermark ----------------------------------------------

def keep_closed_daily_totals(spark: SparkSession, stream: DataFrame, sales_table: str, totals_table: str,
                             late_table: str, progress_table: str, checkpoint: str, delay_days: int = 3,
                             interval: str | None = None) -> StreamingQuery:
    """Daily sales per store, each day closed once the watermark passes it.

    The watermark lies ``delay_days`` before the latest sale date of all
    earlier batches, and a day closes when the watermark moves beyond it. Its
    totals are then written once to ``totals_table``. New sales of a closed day
    are left out of them and stored in ``late_table``, so that every distinct
    dated sale is in a closed day's totals, in ``late_table``, or of a day still
    open. Spark's own watermark drops such rows without a trace, which is why
    days are closed here. Sales without a date belong to no day and stay in
    ``sales_table`` only. ``progress_table`` keeps the latest date of each batch.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        before = None
        if exists(spark, progress_table):
            before = (spark.read.parquet(progress_table).where(F.col(BATCH_ID) < batch_id)
                      .agg(F.max("latest")).first()[0])
        fresh = append_new_rows(spark, batch, sales_table, "fec_trans", batch_id).drop(TEXT_NULLS)
        newest = fresh.agg(F.max("fec_trans")).first()[0]
        latest = max((day for day in (before, newest) if day), default=None)
        write_batch_output(spark.createDataFrame([(latest,)], "latest date"), progress_table, batch_id)
        delay = dt.timedelta(delay_days)
        day = F.col("fec_trans")
        if before:
            write_batch_output(fresh.where(day < before - delay), late_table, batch_id)
        if latest and latest != before:
            closing = day < latest - delay
            if before:
                closing &= day >= before - delay
            write_batch_output(daily_store_totals(read_clean_sales(spark, sales_table).where(closing)),
                               totals_table, batch_id)

    return run_to_end(stream, checkpoint, per_batch, interval=interval)


def daily_store_totals(clean_sales: DataFrame) -> DataFrame:
    """Net value, rows and units per store and date."""
    return (clean_sales.withColumn("vr_venta_neto", sales.net_value())
            .groupBy("id_tienda", "fec_trans")
            .agg(F.coalesce(F.sum("vr_venta_neto"), F.lit(0)).cast("decimal(28,2)").alias("ventas_netas"),
                 F.count(F.lit(1)).alias("transacciones"),
                 F.sum("qty_vendida").cast("bigint").alias("unidades")))


def read_closed_daily_totals(spark: SparkSession, totals_table: str, late_table: str) -> DataFrame:
    """Totals of every closed day and store, with the late sales left out of them.

    ``transacciones_tardias`` and ``ventas_tardias`` count and sum those. A store
    whose sales of a day all came late has a row with totals of 0.
    """
    keys = ["id_tienda", "fec_trans"]
    totals = {"ventas_netas": "decimal(28,2)", "transacciones": "bigint", "unidades": "bigint"}
    late = {"transacciones_tardias": "bigint", "ventas_tardias": "decimal(28,2)"}
    parts = []
    if exists(spark, totals_table):
        parts.append(spark.read.parquet(totals_table).select(*keys, *totals))
    if exists(spark, late_table):
        parts.append(daily_store_totals(spark.read.parquet(late_table)).select(
            *keys, F.col("transacciones").alias("transacciones_tardias"), F.col("ventas_netas").alias("ventas_tardias")))
    empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in (
        {"id_tienda": "bigint", "fec_trans": "date"} | totals | late).items()))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)
    return both.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (totals | late).items()))


# Stock-out alerts ------------------------------------------------------------

ALERT_COLUMNS = [
    "art_id", "id_tienda", "id_snapshot", "fec_snapshot", "stock_disponible",
    "promedio_consumo_14dias", "cobertura_dias", "stock_proyectado_7dias",
    "tiempo_repo_dias", "dias_umbral_riesgo", "id_proveedor", "razon_social",
]


def current_alerts(spark: SparkSession, latest_stock: str, sales_table: str, products: DataFrame,
                   suppliers: DataFrame, days: int = 14) -> DataFrame:
    """Alerted (product, store) pairs from the stored latest counts and sales.

    Each pair is judged on its own latest count; consumption is anchored on
    the latest sale date stored so far.
    """
    from vitrina.plans import inventory

    stock = incremental.read_keyed_table(spark, latest_stock, [f.name for f in S.SOURCE_SCHEMAS[S.STOCK].fields])
    sold = read_clean_sales(spark, sales_table)
    risk = inventory.stock_risk(stock, inventory.consumo_promedio_diario(sold, days), products, suppliers)
    return risk.where(F.col("alerta_quiebre_7dias")).select(*ALERT_COLUMNS)


def keep_stock_alerts(spark: SparkSession, stock_stream: DataFrame, sales_stream: DataFrame,
                      products: DataFrame, suppliers: DataFrame, latest_stock: str,
                      sales_table: str, alerts_table: str, events_table: str,
                      checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Raise and clear stock-out alerts as stock counts and sales arrive.

    Each micro-batch of the two tagged streams updates the latest count per
    (product, store) (an older count never replaces a newer one) and the
    distinct sales; then the alerts of every pair are recomputed from the
    stored state. Pairs are bounded by products x stores, so this stays
    small as sales grow. The current alerts replace ``alerts_table``; each
    batch appends to ``events_table`` the pairs whose alert was raised
    (``estado`` = 'alerta') or cleared ('normal'), with the batch id.
    """
    stock_cols = [f.name for f in S.SOURCE_SCHEMAS[S.STOCK].fields]
    sale_cols = [f.name for f in S.SOURCE_SCHEMAS[S.SALES].fields]
    st = stock_stream.select(F.lit("stock").alias("_kind"), *stock_cols)
    sl = sales_stream.select(F.lit("sale").alias("_kind"), *sale_cols)
    tagged = st.unionByName(sl, allowMissingColumns=True)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("_kind") == "stock").select(*stock_cols)
        if not counts.isEmpty():
            order = ["fec_snapshot", "id_snapshot"]
            if exists(spark, latest_stock):
                incremental.merge_latest_into_keyed_table(spark, latest_stock, counts, STOCK_KEYS, order)
            else:
                latest = incremental.latest_per_key(counts, STOCK_KEYS, order, keep_order=True).select(*stock_cols)
                incremental.create_keyed_table(latest, latest_stock, STOCK_KEYS)
        sold = batch.where(F.col("_kind") == "sale").select(*sale_cols)
        if not sold.isEmpty():
            append_new_rows(spark, sold, sales_table, "fec_trans", batch_id)
        if not (exists(spark, latest_stock) and exists(spark, sales_table)):
            return
        now = current_alerts(spark, latest_stock, sales_table, products, suppliers).checkpoint(eager=True)
        if exists(spark, alerts_table):
            before = spark.read.parquet(alerts_table).select(*STOCK_KEYS).checkpoint(eager=True)
            raised = now.select(*STOCK_KEYS).join(before, STOCK_KEYS, "left_anti") \
                .withColumn("estado", F.lit("alerta"))
            cleared = before.join(now.select(*STOCK_KEYS), STOCK_KEYS, "left_anti") \
                .withColumn("estado", F.lit("normal"))
            changes = raised.unionByName(cleared)
        else:
            changes = now.select(*STOCK_KEYS).withColumn("estado", F.lit("alerta"))
        write_batch_output(changes, events_table, batch_id)
        now.write.mode("overwrite").parquet(alerts_table)

    return run_to_end(tagged, checkpoint, per_batch, interval=interval)
