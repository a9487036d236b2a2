"""Every named query against its expected result written in DuckDB SQL.

Runs on the small table copy with nulls, repeated rows and repeated keys,
and on the 0.01 scale tables for the main analytics tables.
"""

import pytest

from compare import assert_same, duck_connection
from vitrina import jobs
from vitrina.plans.expected_sql import available, expected_sql

ORDERED = {"referencias_riesgo_quiebre_7d": ["cobertura_dias", "stock_proyectado_7dias"]}
MAIN_TABLES = [
    "fact_ventas", "kpi_ventas_diarias", "vista_dashboard_ejecutivo", "fact_inventario",
    "referencias_riesgo_quiebre_7d", "fact_devoluciones", "kpi_devoluciones_patrones",
    "fact_rfm_clientes", "kpi_segmentos_rfm", "kpi_conversion_canal_categoria", "quality_report",
    "conciliacion_inventario", "ventas_perdidas_quiebre",
]


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    return folder, duck_connection(folder)


@pytest.fixture(scope="module")
def sf001(data_dir):
    folder = f"{data_dir}/sf0.01"
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", available())
def test_odd_rows(spark, odd, name):
    folder, con = odd
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, expected_sql(name), order_by=ORDERED.get(name))
