"""Rebuilding the analytics layer, erasing members, quarantine files, supply plan and forecast test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina import schemas as S
from vitrina.erasure import erase_members, member_tables
from vitrina.plans.replenishment import plan_abastecimiento
from vitrina.refresh import ANALYTICS_TABLES, AnalyticsLayer, daily_refresh, rebuild_analytics_layer
from vitrina.sources.landing import ANALYTICS, CLEAN, RAW, Lake, partition_columns, write_table

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def lake(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("layers"))
    daily_refresh(spark, f"{data_dir}/sf0.001", root, AS_OF)
    return Lake(root)


def rows(spark, lake, layer, name):
    df = spark.read.parquet(lake.path(layer, name))
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_rebuild_reads_the_clean_layer_only(spark, lake, tmp_path):
    refreshed = {name: rows(spark, lake, ANALYTICS, name) for name in ANALYTICS_TABLES}
    clean_only = Lake(str(tmp_path))
    for name in S.SOURCE_TABLES:
        write_table(spark.read.parquet(lake.path(CLEAN, name)), clean_only.path(CLEAN, name))
    report = {r.tabla: r for r in rebuild_analytics_layer(spark, clean_only.root, AS_OF).collect()}
    assert {name: rows(spark, clean_only, ANALYTICS, name) for name in ANALYTICS_TABLES} == refreshed
    assert {name: r.filas for name, r in report.items()} == {name: len(found) for name, found in refreshed.items()}

    stores = spark.read.parquet(lake.path(CLEAN, S.STORES))
    write_table(stores.where("id_tienda > 1"), clean_only.path(CLEAN, S.STORES))
    one = rebuild_analytics_layer(spark, clean_only.root, AS_OF, "dim_tiendas").collect()
    assert [(r.tabla, r.filas) for r in one] == [("dim_tiendas", stores.where("id_tienda > 1").count())]
    assert rows(spark, clean_only, ANALYTICS, "vista_dashboard_ejecutivo") == refreshed["vista_dashboard_ejecutivo"]


def test_sales_fact_is_stored_as_the_clean_sales_are(spark, lake, tmp_path):
    sales, copy = spark.read.parquet(lake.path(CLEAN, S.SALES)), Lake(str(tmp_path))
    write_table(sales, copy.path(CLEAN, S.SALES))
    for target, dates in ((lake, ["fec_trans"]), (copy, [])):
        assert AnalyticsLayer(spark, target).write("fact_ventas") == sales.count()
        path = target.path(ANALYTICS, "fact_ventas")
        assert partition_columns(spark.read.parquet(path), path) == dates


def test_erased_members_are_in_no_table(spark, lake, tmp_path):
    copy = Lake(str(tmp_path))
    tables = member_tables(spark, lake)
    assert len(tables) == 9 and tables[-2:] == [(CLEAN, S.MEMBERS), (RAW, S.MEMBERS)]
    for layer, name in tables:
        write_table(spark.read.parquet(lake.path(layer, name)), copy.path(layer, name))
    # Tables that other jobs keep in the same lake, one of them in partitions.
    scores = spark.read.parquet(copy.path(ANALYTICS, "fact_rfm_clientes"))
    scores.withColumn("fecha_corte", F.lit(AS_OF)).write.partitionBy("fecha_corte").parquet(copy.path(ANALYTICS, "history"))
    write_table(spark.read.parquet(copy.path(CLEAN, S.VISITS)), copy.path("checked", S.VISITS))
    tables = member_tables(spark, copy)
    assert len(tables) == 11
    inactive = spark.read.parquet(copy.path(RAW, S.MEMBERS)).where("not activo").select("id_miembro")
    ids = {r[0] for r in inactive.collect()}
    net = spark.read.parquet(copy.path(ANALYTICS, "fact_ventas")).agg(F.sum("vr_venta_neto")).first()

    # A run that stopped while it replaced a table: its copy is complete, the table is not.
    sales = spark.read.parquet(copy.path(RAW, S.SALES))
    n_sales = sales.count()
    write_table(sales, copy.path("erasure/raw", S.SALES))
    (tmp_path / RAW / f"{S.SALES}.parquet" / "_SUCCESS").unlink()
    # A run that stopped before it removed the copy of a complete table.
    write_table(spark.read.parquet(copy.path(CLEAN, S.SALES)), copy.path("erasure/clean", S.SALES))

    first = erase_members(spark, copy.root, inactive).collect()
    assert len(first) == 11 and sum(r.filas_borradas for r in first) > 0 and sum(r.filas_anonimizadas for r in first) > 0
    for layer, name in tables:
        left = spark.read.parquet(copy.path(layer, name)).select("id_miembro").distinct().collect()
        assert not ids & {r[0] for r in left}
    assert not list(tmp_path.glob("erasure/*/*.parquet"))
    assert [p.name for p in (tmp_path / ANALYTICS / "history.parquet").glob("fecha*")] == [f"fecha_corte={AS_OF}"]
    assert spark.read.parquet(copy.path(RAW, S.SALES)).count() == n_sales
    assert spark.read.parquet(copy.path(ANALYTICS, "fact_ventas")).agg(F.sum("vr_venta_neto")).first() == net
    again = erase_members(spark, copy.root, spark.createDataFrame([(i,) for i in ids], "id_miembro long")).collect()
    assert [(r.filas_borradas, r.filas_anonimizadas) for r in again] == [(0, 0)] * 11
    assert [r.filas_restantes for r in again] == [r.filas_restantes for r in first]


def test_usable_and_quarantined_rows_are_all_clean_rows(spark, data_dir, tmp_path):
    found = jobs.cuarentena_fuentes(spark, f"{data_dir}/odd", lake_root=str(tmp_path)).count()
    held = 0
    for name in (S.SALES, S.VISITS, S.STOCK, S.RETURNS):
        split = spark.read.parquet(Lake(str(tmp_path)).path("checked", name))
        clean = jobs.open_sources(spark, f"{data_dir}/odd").clean(name)
        assert split.select(*clean.columns).exceptAll(clean).isEmpty() and split.count() == clean.count()
        held += split.where("not usable").count()
    assert held == found > 0


def test_supply_plan_serves_the_largest_need_first(spark):
    day = dt.date(2024, 12, 31)
    # Made-up counts: (store, available) with a minimum of 10 and a maximum of 20.
    counts = [(1, 0), (2, 4), (3, 28), (4, 23), (5, 3), (6, 90), (7, 15)]
    stock = spark.createDataFrame([(s, 1, s, day, n, 0, 0, 10, 20) for s, n in counts],
                                  "id_snapshot long, art_id long, id_tienda long, fec_snapshot date, stock_fisico long, "
                                  "stock_transito long, stock_reservado long, stock_minimo_config long, stock_maximo_config long")
    products = spark.createDataFrame([(1, 8), (1, 7)], "art_id long, id_proveedor long")
    stores = spark.createDataFrame([(s, None if s == 6 else "CO") for s in range(1, 8) if s != 5], "id_tienda long, id_pais string")
    plan = {(r.id_tienda_destino, r.id_tienda_origen, r.id_proveedor): r.unidades
            for r in plan_abastecimiento(stock, products, stores).collect()}
    assert plan == {(1, 3, None): 8, (1, 4, None): 2, (2, 4, None): 1, (2, None, 7): 5, (5, None, 7): 7}
