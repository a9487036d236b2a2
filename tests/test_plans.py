"""Physical plans stay distributed: no Cartesian products, no nested-loop
joins, no row-at-a-time Python, and master tables are broadcast."""

import contextlib
import inspect
import io

import pytest

from vitrina import jobs

WRITERS = {"land_raw_sources", "export_sources", "read_sources_csv", "load_sources_to_database",
           "daily_refresh", "analytics_for_checks", "quality_report", "rfm_historial_semanal", "cuarentena_fuentes"}
QUERIES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                 if not n.startswith("_") and f.__module__ == "vitrina.jobs" and n not in WRITERS)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def unwritten(name):
    """The job's table as it is computed, before it is written and read back."""
    return inspect.unwrap(getattr(jobs, name))


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_no_pairwise_or_python_row_operators(spark, data_dir, name):
    text = plan_text(unwritten(name)(spark, f"{data_dir}/sf0.001"))
    assert not [op for op in FORBIDDEN if op in text]


def test_fact_is_joined_to_broadcast_masters(spark, data_dir):
    text = plan_text(unwritten("kpi_ventas_diarias")(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_date_windows_reach_the_scan(spark, data_dir):
    text = plan_text(jobs.trailing_window_sales(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("fec_trans" in line and "GreaterThanOrEqual" in line for line in scans)


def test_visit_scans_read_only_needed_columns(spark, data_dir):
    text = plan_text(unwritten("kpi_conversion_canal_categoria")(spark, f"{data_dir}/sf0.001"))
    visit_schema = [line for line in text.splitlines()
                    if line.startswith("ReadSchema") and "id_visita" in line]
    assert visit_schema and all("tipo_interaccion" not in line and "fec_visita" not in line
                                for line in visit_schema)
