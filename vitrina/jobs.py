"""Named queries: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the eight raw source tables as
``<name>.parquet``, or the root of a lake that the daily refresh wrote. From a
lake, jobs read the stored clean tables; from raw tables, they clean what they
need first. Each derives the analytics tables it needs and returns a DataFrame. Jobs of the clean and analytics layers write their table
and return what is stored; like landing, exports and the daily refresh they
write below the session's shared checkpoint folder unless given a target.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import schemas as S
from vitrina.plans import attribution, conversion, customers, daily_sketches, dimensions, inventory, moments, profiling, quality
from vitrina.plans import quarantine, replenishment
from vitrina.plans import returns as returns_plans
from vitrina.plans import sales, similar_names, stock_flows, trends
from vitrina.plans.incremental import replace_partitions
from vitrina.session import is_local, scratch_path
from vitrina.sources.landing import ANALYTICS, CLEAN, Lake, StoredSources, open_sources, stored_rows, write_table
from vitrina.sources.tables import Sources

LOG = logging.getLogger(__name__)

# Visit columns that the (channel, category) cell tables need.
VISIT_CELL_COLUMNS = ["art_id", "canal_visita", "id_miembro"]

# Layer of the clean tables split into usable and quarantined rows.
CHECKED = "checked"

# First and last Sunday of the weekly RFM history.
RFM_HISTORY_FIRST_SUNDAY = dt.date(2024, 1, 7)
RFM_HISTORY_LAST_SUNDAY = dt.date(2024, 12, 29)


def _written(layer: str, name: str, order: Sequence[str] = ()) -> Callable:
    """Let a job write its table, replacing the previous one, and return what is stored.

    Adds the argument ``lake_root``, by default a new lake below the shared
    checkpoint folder. The number of rows is logged. ``order`` is the order
    in which the stored rows are returned.
    """
    def writing(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def run(spark: SparkSession, source_dir: str, *args, lake_root: str | None = None, **options) -> DataFrame:
            path = Lake(lake_root or scratch_path(spark, "lake")).path(layer, name)
            df = job(spark, source_dir, *args, **options)
            write_table(df, path)
            LOG.info("%s table %s: %d rows", layer, name, stored_rows(spark, path))
            stored = spark.read.schema(df.schema).parquet(path)
            return stored.orderBy(*order) if order else stored

        return run

    return writing


def _fact(src: Sources) -> DataFrame:
    return sales.fact_ventas(src.clean(S.SALES))


def _sale_day(src: Sources):
    """Latest sale date, read from the raw table (one column, no deduplication)."""
    return src.latest(S.SALES, "fec_trans")


def _snapshot_day(src: Sources):
    return src.latest(S.STOCK, "fec_snapshot")


def _raw_tables(src: Sources) -> dict[str, DataFrame]:
    return {name: src.raw(name) for name in S.SOURCE_TABLES}


# Clean layer -------------------------------------------------------------

def _cleaned(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The clean form of a raw table, made anew also where ``source_dir`` is a lake."""
    return Sources(spark, open_sources(spark, source_dir).folder).clean(name)


@_written(CLEAN, S.SUPPLIERS)
def clean_proveedores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suppliers without exact copies, null text filled."""
    return _cleaned(spark, source_dir, S.SUPPLIERS)


@_written(CLEAN, S.PRODUCTS)
def clean_articulos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products without exact copies, null text filled."""
    return _cleaned(spark, source_dir, S.PRODUCTS)


@_written(CLEAN, S.STORES)
def clean_tiendas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores without exact copies, null text filled."""
    return _cleaned(spark, source_dir, S.STORES)


@_written(CLEAN, S.MEMBERS)
def clean_miembros(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members without exact copies, null text filled, gender and age band hashed."""
    return _cleaned(spark, source_dir, S.MEMBERS)


@_written(CLEAN, S.SALES)
def clean_ventas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales without exact copies, null text filled."""
    return _cleaned(spark, source_dir, S.SALES)


@_written(CLEAN, S.VISITS)
def clean_visitas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel visits without exact copies, null text filled."""
    return _cleaned(spark, source_dir, S.VISITS)


@_written(CLEAN, S.STOCK)
def clean_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock counts without exact copies."""
    return _cleaned(spark, source_dir, S.STOCK)


@_written(CLEAN, S.RETURNS)
def clean_devoluciones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns without exact copies, null text filled."""
    return _cleaned(spark, source_dir, S.RETURNS)


# Dimensions and facts ----------------------------------------------------

@_written(ANALYTICS, "dim_productos")
def dim_productos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: each clean product row with its supplier's attributes, category levels and a 30% estimated margin."""
    src = open_sources(spark, source_dir)
    return dimensions.dim_productos(src.clean(S.PRODUCTS), src.dimension(S.SUPPLIERS))


@_written(ANALYTICS, "dim_tiendas")
def dim_tiendas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension with country name, city label, upper-cased known formats and distribution zone."""
    return dimensions.dim_tiendas(open_sources(spark, source_dir).clean(S.STORES))


@_written(ANALYTICS, "dim_clientes")
def dim_clientes(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Member dimension; tenure is counted up to ``as_of`` (default: the run date)."""
    return dimensions.dim_clientes(open_sources(spark, source_dir).clean(S.MEMBERS), as_of)


@_written(ANALYTICS, "fact_ventas")
def fact_ventas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: one row per clean sale with net value floored at zero and a discount flag."""
    return _fact(open_sources(spark, source_dir))


@_written(ANALYTICS, "kpi_ventas_diarias")
def kpi_ventas_diarias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net sales, units, rows and mean discount per date, store country code, channel and category."""
    src = open_sources(spark, source_dir)
    return sales.kpi_ventas_diarias(_fact(src), src.dimension(S.PRODUCTS), src.dimension(S.STORES))


@_written(ANALYTICS, "vista_dashboard_ejecutivo")
def vista_dashboard_ejecutivo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per date, country name, store, channel and category, with the average ticket."""
    src = open_sources(spark, source_dir)
    return sales.vista_dashboard_ejecutivo(
        _fact(src), src.dimension(S.PRODUCTS), src.dimension(S.STORES))


def _inventory(src: Sources, fact: DataFrame | None = None) -> DataFrame:
    return inventory.fact_inventario(
        src.clean(S.STOCK), _fact(src) if fact is None else fact, src.dimension(S.PRODUCTS),
        src.dimension(S.SUPPLIERS), sale_anchor=_sale_day(src), snapshot_anchor=_snapshot_day(src))


@_written(ANALYTICS, "fact_inventario")
def fact_inventario(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock counts with 14-day consumption, coverage, 7-day projection and stock-out alert."""
    return _inventory(open_sources(spark, source_dir))


@_written(ANALYTICS, "referencias_riesgo_quiebre_7d", ["cobertura_dias", "stock_proyectado_7dias"])
def referencias_riesgo_quiebre_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerted stock rows, lowest coverage first, then lowest projected stock."""
    return inventory.referencias_riesgo_quiebre_7d(_inventory(open_sources(spark, source_dir)))


def _returned_sales(src: Sources) -> DataFrame:
    """Clean sales rows whose id some return points to, a small share."""
    returned = (src.raw(S.RETURNS).select(F.col("id_trans_origen").alias("id_trans"))
                .where(F.col("id_trans").isNotNull()).distinct())
    return src.clean_matching(S.SALES, returned)


def auditoria_devoluciones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales whose returns do not fit them: more units or money back than sold, another product, an earlier date, no sale."""
    src = open_sources(spark, source_dir)
    return returns_plans.auditoria_devoluciones(src.clean(S.RETURNS), sales.fact_ventas(_returned_sales(src)))


def _returns_fact(src: Sources) -> DataFrame:
    return returns_plans.fact_devoluciones(
        src.clean(S.RETURNS), _returned_sales(src), src.dimension(S.PRODUCTS),
        src.dimension(S.SUPPLIERS))


@_written(ANALYTICS, "fact_devoluciones")
def fact_devoluciones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean return with its sale's price and channel, its product's supplier, reason label and value."""
    return _returns_fact(open_sources(spark, source_dir))


@_written(ANALYTICS, "kpi_devoluciones_patrones")
def kpi_devoluciones_patrones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per reason, category, supplier and channel against sales of the same cell, with the unit rate."""
    src = open_sources(spark, source_dir)
    return returns_plans.kpi_devoluciones_patrones(
        _returns_fact(src), _fact(src), src.dimension(S.PRODUCTS))


@_written(ANALYTICS, "fact_rfm_clientes")
def fact_rfm_clientes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and value quintile scores and segment of every member who bought in the last 90 days."""
    src = open_sources(spark, source_dir)
    return customers.fact_rfm_clientes(_fact(src), anchor=_sale_day(src))


@_written(ANALYTICS, "kpi_segmentos_rfm")
def kpi_segmentos_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members, mean recency, mean frequency and total value per RFM segment of the latest week."""
    src = open_sources(spark, source_dir)
    return customers.kpi_segmentos_rfm(customers.fact_rfm_clientes(_fact(src), anchor=_sale_day(src)))


@_written(ANALYTICS, "kpi_conversion_canal_categoria")
def kpi_conversion_canal_categoria(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, visitors, purchases, converted members, conversion rate and ticket per channel and category."""
    src = open_sources(spark, source_dir)
    return conversion.kpi_conversion_canal_categoria(
        src.clean(S.VISITS, VISIT_CELL_COLUMNS), _fact(src), src.dimension(S.PRODUCTS))


# Quality -----------------------------------------------------------------

CHECKED_TABLES = (
    "fact_ventas", "dim_productos", "fact_inventario", "referencias_riesgo_quiebre_7d", "fact_rfm_clientes",
    "kpi_conversion_canal_categoria", "kpi_devoluciones_patrones", "vista_dashboard_ejecutivo",
)


def analytics_for_checks(src: Sources) -> dict[str, DataFrame]:
    """The analytics tables the quality checks read: as a lake stores them, or derived from ``src``.

    The sales fact feeds six of them, so it is written once below the shared
    checkpoint folder and read back, instead of being cleaned six times; the
    conversion table, read by three checks, is stored the same way.
    """
    built = src.analytics(CHECKED_TABLES) if isinstance(src, StoredSources) else None
    if built:
        return built

    def kept(name: str, df: DataFrame) -> DataFrame:
        path = scratch_path(src.spark, name)
        write_table(df, path)
        return src.spark.read.schema(df.schema).parquet(path)

    fact = kept("fact_ventas", _fact(src))
    products = src.dimension(S.PRODUCTS)
    inv = _inventory(src, fact)
    return {
        "fact_ventas": fact,
        "dim_productos": dimensions.dim_productos(src.clean(S.PRODUCTS), src.dimension(S.SUPPLIERS)),
        "fact_inventario": inv,
        "referencias_riesgo_quiebre_7d": inventory.referencias_riesgo_quiebre_7d(inv),
        "fact_rfm_clientes": customers.fact_rfm_clientes(fact, anchor=_sale_day(src)),
        "kpi_conversion_canal_categoria": kept("conversion", conversion.kpi_conversion_canal_categoria(
            src.clean(S.VISITS, VISIT_CELL_COLUMNS), fact, products)),
        "kpi_devoluciones_patrones": returns_plans.kpi_devoluciones_patrones(
            _returns_fact(src), fact, products),
        "vista_dashboard_ejecutivo": sales.vista_dashboard_ejecutivo(
            fact, products, src.dimension(S.STORES)),
    }


def quality_report(spark: SparkSession, source_dir: str, fail_on_checks: bool = False) -> DataFrame:
    """The fourteen data-quality checks over the analytics tables, each PASSED or FAILED.

    The overall verdict, passed only if all checks are, is logged. With
    ``fail_on_checks`` a failed one raises :class:`QualityCheckFailed`.
    """
    path = scratch_path(spark, "quality_report")
    write_table(quality.quality_report(analytics_for_checks(open_sources(spark, source_dir))), path)
    report = spark.read.parquet(path)
    failed = quality.failed_checks(report).first()["fallidas"]
    LOG.log(logging.WARNING if failed else logging.INFO, "quality verdict: %s", f"{failed} checks failed" if failed else "passed")
    if fail_on_checks and failed:
        raise quality.QualityCheckFailed(f"{failed} quality checks failed; see {path}")
    return report


def cuarentena_fuentes(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Split clean sales, visits, stock counts and returns into usable and quarantined rows.

    Each table is written once below the lake's ``checked`` layer, with its
    reasons, partitioned by ``usable``, so readers of either part skip the
    other. Returns one row per quarantined row: source, id and reasons.
    """
    src = open_sources(spark, source_dir)
    lake = Lake(lake_root or scratch_path(spark, "lake"))
    found, members = [], src.ids(S.MEMBERS)
    for name in quarantine.DATE_COLUMNS:
        judged = quarantine.judged_rows(src.clean_by_id(name), name, members, src.dimension(S.PRODUCTS),
                                        src.dimension(S.STORES), src.raw(S.SALES))
        path = lake.path(CHECKED, name)
        judged = judged.withColumn("usable", F.size(quarantine.REASONS) == 0)
        judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("usable").parquet(path)
        found.append(spark.read.schema(judged.schema).parquet(path).where("not usable").select(
            F.lit(name).alias("tabla"), F.col(judged.columns[0]).alias("id"), quarantine.REASONS))
    return functools.reduce(DataFrame.unionByName, found)


def volume_alert(spark: SparkSession, source_dir: str, umbral: int = quality.DEFAULT_MIN_SALES_ROWS) -> DataFrame:
    """Warning row when the sales fact holds fewer than 900,000 rows."""
    return quality.volume_alert(_fact(open_sources(spark, source_dir)), umbral)


# Building blocks and extra reports ----------------------------------------

def trailing_window_sales(spark: SparkSession, source_dir: str, dias: int = 90) -> DataFrame:
    """Sales fact rows of the 90 days up to the latest sale date, both ends included."""
    src = open_sources(spark, source_dir)
    return sales.trailing_window_sales(_fact(src), dias, anchor=_sale_day(src))


def latest_stock_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean stock counts of the single latest snapshot date."""
    src = open_sources(spark, source_dir)
    return inventory.latest_stock_snapshot(src.clean(S.STOCK), _snapshot_day(src))


def consumo_promedio_diario(spark: SparkSession, source_dir: str, dias: int = 14) -> DataFrame:
    """Units per product and store over the last 14 days (15 dates), divided by 14."""
    src = open_sources(spark, source_dir)
    return inventory.consumo_promedio_diario(_fact(src), dias, anchor=_sale_day(src))


def ventas_por_segmento(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows, units and net value per category, supplier and channel."""
    src = open_sources(spark, source_dir)
    return sales.ventas_por_segmento(_fact(src), src.dimension(S.PRODUCTS))


def rfm_metricas(spark: SparkSession, source_dir: str, dias: int = 90) -> DataFrame:
    """Last purchase, purchase count, net value and recency per member over the last 90 days."""
    src = open_sources(spark, source_dir)
    return customers.rfm_metricas(_fact(src), dias, anchor=_sale_day(src))


def ranking_miembros_monto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members ranked by total net purchases, largest first, ties by lower member id."""
    return customers.ranking_miembros_monto(_fact(open_sources(spark, source_dir)))


def rfm_historial_semanal(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """RFM scores recomputed as of every Sunday of 2024 and the latest sale date.

    Stored with one partition per cut date: a rerun replaces the cuts it
    computes and leaves the others.
    """
    cuts = customers.weekly_cuts(RFM_HISTORY_FIRST_SUNDAY, RFM_HISTORY_LAST_SUNDAY)
    src = open_sources(spark, source_dir)
    fact = sales.fact_ventas(src.clean_by(S.SALES, "id_miembro"))
    history = customers.rfm_historial_semanal(fact, cuts, sale_days=src.dates(S.SALES, "fec_trans"))
    path = Lake(lake_root or scratch_path(spark, "lake")).path(ANALYTICS, "rfm_historial_semanal")
    replace_partitions(history, path, ["fecha_corte"])
    return spark.read.schema(history.schema).parquet(path).select(*history.columns)


def miembros_inactivos(spark: SparkSession, source_dir: str, dias: int = 180) -> DataFrame:
    """Active members without a purchase in the 180 days up to the latest sale date."""
    src = open_sources(spark, source_dir)
    return customers.miembros_inactivos(src.clean(S.MEMBERS), _fact(src), dias, anchor=_sale_day(src))


def perfil_miembros(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile per loyalty member across sales, visits, returns and segment."""
    src = open_sources(spark, source_dir)
    fact = _fact(src)
    return customers.perfil_miembros(
        src.clean(S.MEMBERS), fact, src.clean(S.VISITS, ["id_miembro", "fec_visita"]), src.clean(S.RETURNS),
        _returned_sales(src), src.dimension(S.PRODUCTS), customers.fact_rfm_clientes(fact, anchor=_sale_day(src)))


def cohortes_miembros(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers, net sales and rows of each monthly sign-up cohort per sales month."""
    src = open_sources(spark, source_dir)
    return customers.cohortes_miembros(src.clean(S.MEMBERS), _fact(src))


def perfil_columnas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of the raw tables."""
    return profiling.perfil_columnas(_raw_tables(open_sources(spark, source_dir)))


def reporte_claves_repetidas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids found in more than one raw row, with their rows and distinct versions."""
    return profiling.reporte_claves_repetidas(_raw_tables(open_sources(spark, source_dir)))


def reporte_huerfanos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per foreign key: rows, null keys, orphaned rows and distinct orphaned keys."""
    return profiling.reporte_huerfanos(_raw_tables(open_sources(spark, source_dir)))


def reporte_codigos_desconocidos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of coded text columns outside their documented lists, nulls included."""
    return profiling.reporte_codigos_desconocidos(_raw_tables(open_sources(spark, source_dir)))


def stock_bajo_minimo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock rows below the configured minimum, with the shortfall."""
    return inventory.stock_bajo_minimo(_inventory(open_sources(spark, source_dir)))


def sobrestock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock rows above the configured maximum, with the excess and coverage."""
    return inventory.sobrestock(_inventory(open_sources(spark, source_dir)))


def plan_abastecimiento(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers from stores above their maximum stock to those below their minimum, and purchases for the rest."""
    src = open_sources(spark, source_dir)
    return replenishment.plan_abastecimiento(
        src.clean(S.STOCK), src.clean(S.PRODUCTS), src.raw(S.STORES), _snapshot_day(src))


def ventas_por_hora(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows, net value and units per channel and hour of day."""
    return sales.ventas_por_hora(_fact(open_sources(spark, source_dir)))


def tasa_devolucion_tienda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold, units returned and return rate per store."""
    src = open_sources(spark, source_dir)
    return returns_plans.tasa_devolucion_tienda(_fact(src), src.clean(S.RETURNS))


def afinidad_categorias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members who bought from both categories of every pair of categories."""
    src = open_sources(spark, source_dir)
    return conversion.afinidad_categorias(_fact(src), src.dimension(S.PRODUCTS))


def pares_productos_frecuentes(spark: SparkSession, source_dir: str, min_cestas: int = 3) -> DataFrame:
    """Product pairs bought together in at least three member-store-day baskets."""
    return conversion.pares_productos_frecuentes(_fact(open_sources(spark, source_dir)), min_cestas)


def embudo_canal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visit channel: members reaching each interaction type, visitors and buyers."""
    src = open_sources(spark, source_dir)
    return conversion.embudo_canal(
        src.clean(S.VISITS, ["canal_visita", "id_miembro", "tipo_interaccion"]), _fact(src))


def atribucion_visita_compra(spark: SparkSession, source_dir: str, dias: int = 7) -> DataFrame:
    """Share of sales preceded within seven days by a visit of the same member, product and channel."""
    src = open_sources(spark, source_dir)
    return conversion.atribucion_visita_compra(
        _fact(src), src.clean(S.VISITS, ["id_miembro", "art_id", "canal_visita", "fec_visita"]), dias)


def top_productos_categoria(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten products with the highest net sales in each category."""
    src = open_sources(spark, source_dir)
    return trends.top_productos_categoria(_fact(src), src.dimension(S.PRODUCTS), k)


def ventas_acumuladas_tienda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net sales per store with the running total since its first sale day."""
    return trends.ventas_acumuladas_tienda(_fact(open_sources(spark, source_dir)))


def media_movil_unidades_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product, store and day with the trailing seven-calendar-day mean."""
    return trends.media_movil_unidades_7d(_fact(open_sources(spark, source_dir)))


def resumen_ventas_cubo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales by country code, channel and month with every subtotal and the grand total."""
    src = open_sources(spark, source_dir)
    return trends.resumen_ventas_cubo(_fact(src), src.dimension(S.STORES))


# Landing, exports, database loads and the daily refresh -------------------

# In-process database used when no JDBC URL is given: Derby, in memory, inside
# the Spark JVM. It opens no port and is visible only to that process, so it
# suits a local run; on a cluster pass the URL of a shared database.
IN_PROCESS_DATABASE = "jdbc:derby:memory:{name};create=true"
IN_PROCESS_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def land_raw_sources(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the source tables of ``source_dir`` in the raw layer of ``lake_root``."""
    from vitrina.sources.landing import land_raw_sources as land

    return land(spark, source_dir, Lake(lake_root or scratch_path(spark, "lake")))


def _sources_by_name(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = open_sources(spark, source_dir)
    return {name: src.raw(name) for name in S.SOURCE_TABLES}


def export_sources(spark: SparkSession, source_dir: str, export_root: str | None = None) -> DataFrame:
    """Export every source table as CSV and Parquet below ``export_root``."""
    from vitrina.sources.exports import export_sources as export

    return export(spark, _sources_by_name(spark, source_dir),
                  export_root or scratch_path(spark, "exports"))


def read_sources_csv(spark: SparkSession, source_dir: str, export_root: str | None = None) -> DataFrame:
    """Read the CSV exports back with declared types and compare them with the sources.

    Without ``export_root`` the exports are made first, in a new folder.
    """
    from vitrina.sources.exports import export_sources as export
    from vitrina.sources.exports import read_sources_csv as read_back

    tables = _sources_by_name(spark, source_dir)
    if export_root is None:
        export_root = scratch_path(spark, "exports")
        export(spark, tables, export_root)
    return read_back(spark, tables, export_root)


def load_sources_to_database(spark: SparkSession, source_dir: str, url: str | None = None,
                             properties: dict[str, str] | None = None,
                             export_root: str | None = None) -> DataFrame:
    """Copy each source table, read from its CSV export, into a database table.

    Without ``url`` an in-process database is used (see ``IN_PROCESS_DATABASE``).
    """
    import uuid

    from vitrina.sources.exports import export_sources as export
    from vitrina.sources.exports import load_to_database, read_csv_table

    if export_root is None:
        export_root = scratch_path(spark, "exports")
        export(spark, _sources_by_name(spark, source_dir), export_root)
    if url is None:
        if not is_local(spark):
            raise ValueError("executors cannot share an in-process database; give the url of a shared one")
        url = IN_PROCESS_DATABASE.format(name=f"vitrina_{uuid.uuid4().hex[:8]}")
        properties = {**IN_PROCESS_DRIVER, **(properties or {})}
    tables = {name: read_csv_table(spark, export_root, name) for name in S.SOURCE_TABLES}
    return load_to_database(spark, tables, url, properties)


def daily_refresh(spark: SparkSession, source_dir: str, lake_root: str | None = None,
                  as_of: dt.date | None = None) -> DataFrame:
    """The whole daily job from the landing folder ``source_dir`` into ``lake_root``."""
    from vitrina.refresh import daily_refresh as refresh

    return refresh(spark, source_dir, lake_root or scratch_path(spark, "lake"), as_of)


# Approximate, sampled and model-based tables ------------------------------

def approx_visitantes_distintos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and approximate distinct visitors per channel and category."""
    from vitrina.plans import approximate

    src = open_sources(spark, source_dir)
    return approximate.approx_visitantes_distintos(src.clean(S.VISITS, VISIT_CELL_COLUMNS),
                                                   src.dimension(S.PRODUCTS))


def approx_cuantiles_venta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net sale value per channel."""
    from vitrina.plans import approximate

    return approximate.approx_cuantiles_venta(_fact(open_sources(spark, source_dir)))


def approx_productos_mas_visitados(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products receiving at least one percent of all visits, with their counts."""
    from vitrina.plans import approximate

    return approximate.approx_productos_mas_visitados(
        open_sources(spark, source_dir).clean(S.VISITS, ["art_id"]))


def muestra_ventas_por_canal(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Reproducible one percent Bernoulli sample of sales rows, stratified by channel."""
    from vitrina.plans import approximate

    return approximate.muestra_ventas_por_canal(_fact(open_sources(spark, source_dir)), fraction, seed)


def rfm_aproximado(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM scores cut at approximate quintiles instead of a global ranking."""
    from vitrina.plans import models

    src = open_sources(spark, source_dir)
    return models.rfm_aproximado(_fact(src), anchor=_sale_day(src))


def kmeans_segmentos_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members clustered into five groups on standardised recency, frequency and value."""
    from vitrina.plans import models

    src = open_sources(spark, source_dir)
    return models.kmeans_segmentos_rfm(_fact(src), anchor=_sale_day(src))


def pronostico_demanda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily units per product and store for the next 14 days: recent level times weekday profile."""
    from vitrina.plans import models

    src = open_sources(spark, source_dir)
    return models.pronostico_demanda(_fact(src), src.clean(S.STOCK), sale_anchor=_sale_day(src),
                                     snapshot_anchor=_snapshot_day(src))


def evaluacion_pronostico(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demand forecast against the flat 14-day average on the last 14 days, held out."""
    from vitrina.plans import models

    src = open_sources(spark, source_dir)
    return models.evaluacion_pronostico(_fact(src), anchor=_sale_day(src))


def propension_devolucion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each sale is returned, from a logistic model trained on 80% of sales."""
    from vitrina.plans import models

    src = open_sources(spark, source_dir)
    return models.propension_devolucion(_fact(src), src.clean(S.RETURNS),
                                        src.dimension(S.PRODUCTS), src.dimension(S.STORES))


def recomendaciones_productos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products per member by implicit-feedback ALS on purchases and visits."""
    from vitrina.plans import models

    src = open_sources(spark, source_dir)
    return models.recomendaciones_productos(
        _fact(src), src.clean(S.VISITS, ["id_miembro", "art_id"]), src.dimension(S.PRODUCTS))


def alertas_por_proveedor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-out alerts per supplier (see ``inventory.alertas_por_proveedor``)."""
    return inventory.alertas_por_proveedor(_inventory(open_sources(spark, source_dir)))


def rotacion_inventario(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory turnover per product and store over the last 30 days."""
    src = open_sources(spark, source_dir)
    return inventory.rotacion_inventario(src.clean(S.STOCK), _fact(src), sale_anchor=_sale_day(src))


def stock_al_vender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale with the last stock count before it, to find sales that the count could not cover."""
    src = open_sources(spark, source_dir)
    return moments.stock_al_vender(_fact(src), src.clean(S.STOCK))


def conciliacion_inventario(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stock count against the one before it, to find units that vanished or arrived unrecorded."""
    src = open_sources(spark, source_dir)
    return stock_flows.conciliacion_inventario(src.clean(S.STOCK), _fact(src), src.clean(S.RETURNS))


def ventas_perdidas_quiebre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units that each stock-out probably cost, to see where more stock pays."""
    src = open_sources(spark, source_dir)
    return stock_flows.ventas_perdidas_quiebre(src.clean(S.STOCK), _fact(src))


def alarmas_ventas_tienda(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a store recorded far fewer sales than usual for that weekday."""
    return moments.alarmas_ventas_tienda(_fact(open_sources(spark, source_dir)))


def atribucion_canales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversions credited to visit channels by what would be lost without each."""
    src = open_sources(spark, source_dir)
    return attribution.atribucion_canales(
        src.clean(S.VISITS, ["id_visita", "id_miembro", "fec_visita", "canal_visita"]), _fact(src))


def conversion_rango_fechas(spark: SparkSession, source_dir: str, desde: dt.date | None = None,
                            hasta: dt.date | None = None, summaries: str | None = None) -> DataFrame:
    """Conversion per channel and category from ``desde`` to ``hasta``, by default the last 30 days with visits.

    ``summaries`` is a stored table of daily summaries; without it, it is first
    made from the visits and sales, below the shared checkpoint folder.
    """
    if summaries is None:
        src = open_sources(spark, source_dir)
        summaries = scratch_path(spark, "daily-summaries")
        visits = src.clean(S.VISITS, ["art_id", "fec_visita", "canal_visita", "id_miembro"])
        daily_sketches.daily_summaries(visits, _fact(src), src.dimension(S.PRODUCTS)).repartition("fecha").sortWithinPartitions(
            "fecha").write.parquet(summaries)
    stored = spark.read.parquet(summaries)
    last = hasta or stored.where("visitas > 0").agg(F.max("fecha")).first()[0] or dt.date.min
    return daily_sketches.conversion_between(stored, desde or last - dt.timedelta(days=29 if last > dt.date.min else 0), last)


def nombres_similares(spark: SparkSession, source_dir: str, umbral: float = 0.8) -> DataFrame:
    """Suppliers and products that were probably entered twice under slightly different names."""
    src = open_sources(spark, source_dir)
    suppliers = src.raw(S.SUPPLIERS).select(F.lit(S.SUPPLIERS).alias("tabla"), F.col("id_proveedor").alias("id"), F.col("razon_social").alias("nombre"))
    products = src.raw(S.PRODUCTS).select(F.lit(S.PRODUCTS).alias("tabla"), F.col("art_id").alias("id"), F.col("desc_art").alias("nombre"))
    return similar_names.similar_names(suppliers.union(products), umbral)
