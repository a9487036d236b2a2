"""Round trips and reruns of the jobs that write."""

from vitrina import jobs
from vitrina.refresh import daily_refresh
from vitrina.sources.landing import Lake, land_raw_sources, list_parquet_tables
from vitrina.sources.tables import SchemaMismatchError


def test_landing_rejects_a_source_with_other_columns(spark, tmp_path):
    landing = str(tmp_path / "landing")
    # Made-up table with the name of a source but a different schema.
    spark.createDataFrame([(1, "x")], "id long, nombre string").write.parquet(f"{landing}/mstr_tiendas.parquet")
    try:
        land_raw_sources(spark, landing, Lake(str(tmp_path / "lake")), ["mstr_tiendas"])
    except SchemaMismatchError:
        return
    raise AssertionError("a table with other columns was landed")


def test_landing_twice_gives_the_same_raw_layer(spark, data_dir, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    a = sorted(map(tuple, land_raw_sources(spark, f"{data_dir}/odd", lake).collect()))
    b = sorted(map(tuple, land_raw_sources(spark, f"{data_dir}/odd", lake).collect()))
    assert a == b and len(a) == len(list_parquet_tables(spark, f"{data_dir}/odd"))


def test_daily_refresh_rerun_gives_the_same_report(spark, data_dir, tmp_path):
    import datetime as dt

    root = str(tmp_path / "lake")
    first = sorted(map(tuple, daily_refresh(spark, f"{data_dir}/odd", root, dt.date(2025, 1, 1)).collect()))
    second = sorted(map(tuple, daily_refresh(spark, f"{data_dir}/odd", root, dt.date(2025, 1, 1)).collect()))
    assert first == second
    assert len([r for r in first if r[0] == "analytics"]) == 13
    stored = spark.read.parquet(f"{root}/analytics/fact_ventas.parquet")
    assert stored.count() == jobs.fact_ventas(spark, f"{data_dir}/odd").count()
