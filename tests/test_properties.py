"""Properties that must hold on any input."""

import pytest
from pyspark.sql import functions as F

from vitrina import jobs
from vitrina import schemas as S
from vitrina.operators.cleaning import clean_table
from vitrina.sources.tables import Sources


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("table", S.SOURCE_TABLES)
def test_cleaning_is_idempotent(spark, folder, table):
    once = clean_table(Sources(spark, folder).raw(table))
    twice = clean_table(once)
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_results_do_not_depend_on_partition_count(spark, folder):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            rfm = sorted(map(tuple, jobs.fact_rfm_clientes(spark, folder).collect()))
            ranking = sorted(map(tuple, jobs.ranking_miembros_monto(spark, folder).collect()))
            return rfm, ranking
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(3) == run(11)


def test_net_totals_agree_across_sales_tables(spark, folder):
    from vitrina.functions.codes import COUNTRY_NAMES
    from vitrina.plans import sales

    src = Sources(spark, folder)
    products = src.clean(S.PRODUCTS)
    stores = src.clean(S.STORES).where(F.col("id_pais").isin(*COUNTRY_NAMES))
    single_products = products.join(products.groupBy("art_id").count().where("count = 1"), "art_id")
    single_stores = stores.join(stores.groupBy("id_tienda").count().where("count = 1"), "id_tienda")
    # Sales with one known product, one store with a mapped country, and a date:
    # every net value then lands exactly once in each table.
    fact = (jobs.fact_ventas(spark, folder)
            .join(single_products.select("art_id"), "art_id")
            .join(single_stores.select("id_tienda"), "id_tienda")
            .where(F.col("fec_trans").isNotNull()))
    total = fact.agg(F.sum("vr_venta_neto")).first()[0]
    kpi = sales.kpi_ventas_diarias(fact, single_products, single_stores)
    dash = sales.vista_dashboard_ejecutivo(fact, single_products, single_stores)
    assert total is not None
    assert kpi.agg(F.sum("ventas_netas")).first()[0] == total
    assert dash.agg(F.sum("ventas_totales")).first()[0] == total


def test_conversion_rates_lie_in_unit_interval(spark, folder):
    rates = jobs.kpi_conversion_canal_categoria(spark, folder).select("tasa_conversion").collect()
    assert rates and all(0.0 <= r[0] <= 1.0 for r in rates)
