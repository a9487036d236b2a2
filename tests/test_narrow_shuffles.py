"""Reports that compare whole rows or many dates, without sending these between tasks."""

import datetime as dt
import re
from decimal import Decimal

from vitrina import schemas as S
from vitrina.operators.cleaning import clean_table
from vitrina.plans import conversion, profiling, quarantine
from vitrina.refresh import clean_by_date
from vitrina.sources.tables import Sources

ROWS = [(1, "a", None), (1, None, "a"), (1, "a", None), (2, "", "b"), (None, "x", "y"), (None, "x", "y")]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_keys_group_digests_of_rows(spark):
    found = profiling.reporte_claves_repetidas({"t": spark.createDataFrame(ROWS, "id long, a string, b string")})
    assert {tuple(r)[1:] for r in found.collect()} == {(1, 3, 2), (None, 2, 1)}
    assert all("a#" not in keys for keys in re.findall(r"hashpartitioning\((.*)\)", plan(found)))


def test_column_profile_does_not_shuffle_rows_as_text(spark):
    wide = spark.createDataFrame([(i % 2, "x" * 500) for i in range(4)], "id long, a string")
    found = profiling.profile_table("t", wide)
    assert {tuple(r)[1:] for r in found.collect()} == {("id", 4, 0, 2, 2), ("a", 4, 0, 1, 2)}
    assert "sha2" in plan(found)


def test_visits_are_not_copied_for_every_date_they_explain(spark):
    day = dt.date(2024, 5, 10)

    def before(days):
        return day - dt.timedelta(days=days)

    net = Decimal("2.00")
    fact = spark.createDataFrame(
        [(1, 7, 1, "web", day, net), (2, 7, 1, "web", before(9), net), (3, None, 1, "web", day, net), (4, 7, None, "web", day, net),
         (5, 7, 1, "web", None, net), (6, 7, 2, "web", day, net), (6, 7, 2, "web", day, net), (7, 7, 1, "app", day, net)],
        "id_trans long, id_miembro long, art_id long, canal_venta string, fec_trans date, vr_venta_neto decimal(18,2)")
    visits = spark.createDataFrame(
        [(7, 1, "web", before(7)), (7, 1, "web", before(8)), (7, 2, "web", day), (None, 1, "web", day), (7, None, "web", day),
         (7, 1, "app", before(8)), (7, 1, "app", None)], "id_miembro long, art_id long, canal_visita string, fec_visita date")
    found = conversion.atribucion_visita_compra(fact, visits)
    assert "Generate" not in plan(found)
    assert {r["canal_venta"]: (r["ventas"], r["atribuidas"]) for r in found.collect()} == {"web": (7, 3), "app": (1, 0)}


def made_up_returns(spark):
    day = dt.date(2024, 5, 10)
    rows = [(1, 10, 7, 1, day, 1, None, "Web", "Abierta"), (1, 10, 7, 1, day, 1, None, "Web", "Abierta"),
            (2, 10, 7, 1, day, 1, None, "Web", "Abierta"), (2, 10, 7, 1, day, 2, None, "Web", "Abierta"), (3, 11, 8, 1, None, 1, "a", "Web", "Abierta")]
    names = ["id_devolucion", "id_trans_origen", "art_id", "id_tienda", "fec_devolucion", "qty_devuelta", "motivo", "canal", "estado"]
    types = ["long", "long", "long", "long", "date", "long", "string", "string", "string"]
    return spark.createDataFrame(rows, ", ".join(map(" ".join, zip(names, types))))


def test_quarantine_moves_rows_once(spark):
    def ids(name, *known):
        return spark.createDataFrame([(i,) for i in known], f"{name} long").hint("broadcast")

    rows = clean_table(made_up_returns(spark).repartition("id_devolucion"))
    judged = quarantine.judged_rows(rows, S.RETURNS, ids("m"), ids("p", 7), ids("t", 1), ids("v", 10))
    assert plan(judged).count("hashpartitioning(id_devolucion") == 1
    found = sorted((r["id_devolucion"], r["motivos"]) for r in judged.collect())
    assert found == [(1, []), (2, ["VERSION"]), (2, ["VERSION"]), (3, ["FECHA", "PRODUCTO", "VENTA"])]


def test_clean_rows_are_moved_once_to_be_written_by_date(spark):
    raw = made_up_returns(spark)
    for rows in (5, 100_000_000):
        clean = clean_by_date(raw, "fec_devolucion", rows)
        assert plan(clean).count("hashpartitioning") == 1
        assert sorted(map(str, clean.collect())) == sorted(map(str, clean_table(raw).collect()))


def test_copies_are_not_looked_for_among_all_rows_of_a_file(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    for found in (src.clean(S.SALES), src.clean(S.VISITS, ["art_id", "id_miembro"])):
        after, before = plan(found).split("Exchange hashpartitioning")
        assert "HashAggregate" in after and "HashAggregate" not in before
