"""Steps beside the returned rows: writing, refusing bad input, parameters."""

import logging
from datetime import date, timedelta

import pytest

from vitrina import jobs, schemas
from vitrina.plans import conversion
from vitrina.plans.incremental import among, create_keyed_table, merge_into_keyed_table
from vitrina.plans.profiling import profile_table
from vitrina.plans.quality import QualityCheckFailed
from vitrina.sources.landing import Lake, MissingSourceError, land_raw_sources, open_sources
from vitrina.sources.tables import SchemaMismatchError, value_bytes
from vitrina.streaming import jobs as streams
from vitrina.streaming.sinks import BATCH_ID, write_batch_output


@pytest.fixture
def landing(spark, data_dir, tmp_path):
    """A landing folder of its own, which the test may change."""
    for name in schemas.SOURCE_TABLES:
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(50).write.parquet(f"{tmp_path}/in/{name}.parquet")
    spark.range(3).write.parquet(f"{tmp_path}/in/other.parquet")
    return f"{tmp_path}/in"


def test_landing_takes_every_table_and_refuses_changed_sources(spark, landing, tmp_path):
    lake = Lake(f"{tmp_path}/lake")
    rows = {r["tabla"]: r["filas"] for r in land_raw_sources(spark, landing, lake).collect()}
    assert set(rows) == {*schemas.SOURCE_TABLES, "other"} and rows["other"] == 3
    stores = spark.read.parquet(f"{landing}/mstr_tiendas.parquet").drop("id_pais").toPandas()
    spark.createDataFrame(stores.head(20)).write.mode("overwrite").parquet(f"{landing}/mstr_tiendas.parquet")
    with pytest.raises(SchemaMismatchError):
        land_raw_sources(spark, landing, lake)


def test_one_changed_file_stops_landing(spark, landing, tmp_path):
    stores = spark.read.parquet(f"{landing}/mstr_tiendas.parquet")
    stores.drop("id_pais").limit(6).coalesce(1).write.mode("append").parquet(f"{landing}/mstr_tiendas.parquet")
    with pytest.raises(SchemaMismatchError):
        land_raw_sources(spark, landing, Lake(f"{tmp_path}/lake"))
    with pytest.raises(SchemaMismatchError):
        jobs.daily_refresh(spark, landing, f"{tmp_path}/lake")
    assert not (tmp_path / "lake").exists()


def test_refresh_refuses_a_missing_source(spark, data_dir, tmp_path):
    for name in schemas.SOURCE_TABLES[:-1]:
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").limit(5).write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(MissingSourceError, match=schemas.SOURCE_TABLES[-1]):
        jobs.daily_refresh(spark, f"{tmp_path}/in", f"{tmp_path}/lake")


def test_jobs_write_their_table_and_report_its_rows(spark, data_dir, tmp_path, caplog):
    caplog.set_level(logging.INFO)
    folder, lake = f"{data_dir}/odd", f"{tmp_path}/lake"
    for _ in range(2):  # the second run replaces the table
        n = jobs.clean_tiendas(spark, folder, lake_root=lake).count()
        assert spark.read.parquet(f"{lake}/clean/mstr_tiendas.parquet").count() == n
        n = jobs.dim_productos(spark, folder, lake_root=lake).count()
        assert spark.read.parquet(f"{lake}/analytics/dim_productos.parquet").count() == n
        assert f"analytics table dim_productos: {n} rows" in caplog.text


def test_quality_verdict(spark, landing, caplog):
    caplog.set_level(logging.INFO)
    sales = spark.read.parquet(f"{landing}/trans_ventas.parquet").schema
    spark.createDataFrame([], sales).write.mode("overwrite").parquet(f"{landing}/trans_ventas.parquet")
    failed = jobs.quality_report(spark, landing).where("resultado = 'FAILED'").count()
    assert failed and f"quality verdict: {failed} checks failed" in caplog.text
    with pytest.raises(QualityCheckFailed):
        jobs.quality_report(spark, landing, fail_on_checks=True)


def test_parameters_reach_the_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert jobs.trailing_window_sales(spark, folder, dias=0).select("fec_trans").distinct().count() == 1
    assert jobs.volume_alert(spark, folder, umbral=1).first()["alerta"] is False
    assert jobs.top_productos_categoria(spark, folder, k=2).agg({"posicion": "max"}).first()[0] == 2


def test_large_equal_baskets(spark):
    # Made-up sales: three members buy the same forty products.
    rows = [(m, 1, date(2024, 1, 1), a) for m in range(3) for a in range(40)] + [(9, 1, date(2024, 1, 1), 99)]
    fact = spark.createDataFrame(rows, "id_miembro long, id_tienda long, fec_trans date, art_id long")
    pairs = conversion.pares_productos_frecuentes(fact).collect()
    assert len(pairs) == 780 and {tuple(p)[2:] for p in pairs} == {(3, 3, 3)}


def test_merge_reads_only_touched_partitions(spark, tmp_path):
    table = f"{tmp_path}/t"
    create_keyed_table(spark.range(500).withColumnRenamed("id", "k").selectExpr("k", "k as v"), table, ["k"])
    plan = spark.read.parquet(table).where(among("_bucket", [3, None]))._jdf.queryExecution().toString()
    assert "PartitionFilters: [(_bucket" in plan.replace("((", "(")
    merge_into_keyed_table(spark, table, spark.createDataFrame([(7, -7), (900, 1)], "k long, v long"), ["k"])
    rows = {r["k"]: r["v"] for r in spark.read.parquet(table).collect()}
    assert len(rows) == 501 and rows[7] == -7 and rows[900] == 1 and rows[8] == 8


def test_replay_after_compaction_counts_once(spark, tmp_path):
    cells = f"{tmp_path}/cells"
    totals = spark.createDataFrame([("Web", "x", 1, 1, 0, None)],
                                   "canal string, categoria string, id_miembro long, _visits long, _sales long, _net decimal(28,2)")
    for batch in (0, 1, 2):
        write_batch_output(totals, cells, batch)
    streams.compact_conversion(spark, cells)
    write_batch_output(totals, cells, 2)
    stored = spark.read.parquet(cells)
    assert stored.agg({"_visits": "sum"}).first()[0] == 3 and stored.select(BATCH_ID).distinct().count() == 2


def test_a_lake_gives_the_same_rows_as_its_raw_tables(spark, landing, tmp_path):
    lake = f"{tmp_path}/lake"
    jobs.daily_refresh(spark, landing, lake)
    names = ["clean_miembros", "fact_inventario", "kpi_devoluciones_patrones", "kpi_conversion_canal_categoria",
             "trailing_window_sales", "cohortes_miembros", "perfil_columnas", "quality_report"]
    for name in names:
        from_raw, from_lake = (getattr(jobs, name)(spark, folder) for folder in (landing, lake))
        assert from_raw.dtypes == from_lake.dtypes
        assert sorted(from_raw.collect(), key=str) == sorted(from_lake.collect(), key=str), name
    # Stored tables are read as they are: neither cleaned nor built again.
    files = jobs.fact_ventas.__wrapped__(spark, lake).inputFiles()
    assert files and all("/lake/clean/" in f for f in files)
    checked = jobs.analytics_for_checks(open_sources(spark, lake))
    assert all("/lake/analytics/" in f for df in checked.values() for f in df.inputFiles())


def test_value_bytes_bound_long_texts(spark):
    df = spark.createDataFrame([(1, "x" * 1000), (2, None)], "id long, text string")
    assert 1000 < value_bytes(df).first()["bytes"] < 1100 and value_bytes(df.limit(0)).first()["bytes"] == 0
