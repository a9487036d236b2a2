"""Channel attribution, conversion for date ranges, sales alarms and similar names on small tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from vitrina import jobs
from vitrina.plans import attribution, moments
from vitrina.plans.similar_names import similar_names

DAY = dt.date(2024, 5, 1)


def test_hand_solved_chain():
    # Start: 3 of 4 paths begin with a, 1 with b; a converts in 1 of 3 and goes on to b in 1; b converts in 1 of 2.
    counts = {(None, "a"): 3, (None, "b"): 1, ("a", "b"): 1, ("a", True): 1, ("a", False): 1, ("b", True): 1, ("b", False): 1}
    every = 3 / 4 * (1 / 3 + 1 / 3 * 1 / 2) + 1 / 4 * 1 / 2
    assert attribution.removal_effects(counts) == pytest.approx({"a": 1 - 1 / 8 / every, "b": 1 - 1 / 4 / every})
    assert attribution.removal_effects({(None, "a"): 2, ("a", False): 2}) == {"a": 0.0}


def test_steps_equal_a_walk_through_each_path(spark):
    r = random.Random(2)
    visits = [(i, r.choice([None, *range(12)]), DAY + dt.timedelta(r.randrange(9)), r.choice("xyz")) for i in range(300)]
    sales = [(r.choice([None, *range(14)]), r.choice([None, *(DAY + dt.timedelta(i) for i in range(9))])) for _ in range(60)]
    expected = Counter()
    for member in range(14):
        events = sorted([(d, 0, i, c) for i, m, d, c in visits if m == member] + [(d, 1, 0, True) for m, d in set(sales) if m == member and d])
        before = None
        for *_, after in events:
            if after is not True or before is not None:
                expected[before, after] += 1
            before = None if after is True else after
        if before is not None:
            expected[before, False] += 1
    found = attribution.steps(
        spark.createDataFrame(visits, "id_visita bigint, id_miembro bigint, fec_visita date, canal_visita string"),
        spark.createDataFrame(sales, "id_miembro bigint, fec_trans date")).collect()
    assert {(x["de"], x["a"] if x["compra"] is None else x["compra"]): x["veces"] for x in found} == expected


def test_credited_conversions_add_up(spark, data_dir):
    rows = jobs.atribucion_canales(spark, f"{data_dir}/odd").collect()
    assert rows and all(0 <= r["efecto"] <= 1 for r in rows)
    assert sum(r["conversiones"] for r in rows) == pytest.approx(round(sum(r["conversiones"] for r in rows)))


@pytest.mark.parametrize("span", [None, (dt.date(2024, 3, 1), dt.date(2024, 8, 31)), (dt.date(2030, 1, 1), dt.date(2030, 1, 2))])
def test_any_date_range(spark, data_dir, span):
    folder = f"{data_dir}/sf0.01"
    visits, sales, products = (spark.read.parquet(f"{folder}/{t}.parquet").distinct().toPandas()
                               for t in ("mkt_visitas_canal", "trans_ventas", "mstr_articulos"))
    last = visits.fec_visita.max()
    first, last = span or (last - dt.timedelta(29), last)
    category = products.fillna({"id_categ_n1": "SIN_DATO"})[["art_id", "id_categ_n1"]]
    seen, visitors, buyers = Counter(), defaultdict(set), defaultdict(set)
    for who, rows, day, channel in ((visitors, visits, "fec_visita", "canal_visita"), (buyers, sales, "fec_trans", "canal_venta")):
        rows = rows[rows[day].notna() & (rows[day] >= first) & (rows[day] <= last)].merge(category, on="art_id")
        for cell, member in zip(zip(rows[channel].fillna("SIN_DATO"), rows.id_categ_n1), rows.id_miembro):
            seen[cell] += who is visitors
            if member == member:
                who[cell].add(member)
    found = {(r["canal"], r["categoria"]): r for r in jobs.conversion_rango_fechas(spark, folder, *(span or ())).collect()}
    assert set(found) == {cell for cell, n in seen.items() if n}
    for cell, r in found.items():
        both = visitors[cell] & buyers[cell]
        assert abs(r["clientes_visitantes"] - len(visitors[cell])) <= 0.05 * len(visitors[cell]) + 1
        assert abs(r["clientes_compradores"] - len(both)) <= 0.05 * len(visitors[cell] | buyers[cell]) + 1


def test_a_failed_load_raises_an_alarm_and_a_busy_season_does_not(spark):
    r = random.Random(1)
    rows = [(1, DAY + dt.timedelta(i)) for i in range(120) if i != 90 for _ in range(r.randrange(40, 60) * (3 if i > 100 else 1))]
    found = moments.alarmas_ventas_tienda(spark.createDataFrame(rows, "id_tienda bigint, fec_trans date")).collect()
    assert len(found) == 120 - 56 and [x["fecha"] for x in found if x["alarma"]] == [DAY + dt.timedelta(90)]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_names_equal_a_comparison_of_all(spark, threshold):
    r = random.Random(3)
    base = ["Distribuidora Andina SA", "ábaco y cía", "x", "XY", " caja  de té ", "caja de té", None, ""]
    names = [(r.randrange(60), n if not n or r.random() < 0.3 else n.replace(r.choice(n), r.choice("aeio "), 1)) for n in base * 14]

    def parts(name):
        name = " ".join(name.lower().split())
        return {name[i:i + 3] for i in range(max(1, len(name) - 2))} if name else set()

    expected = {}
    for i, a in names:
        for j, b in names:
            one, two = parts(a or ""), parts(b or "")
            if i < j and one and two and len(one & two) / len(one | two) >= threshold:
                expected[i, j] = max(expected.get((i, j), 0), len(one & two) / len(one | two))
    table = spark.createDataFrame([("t", *row) for row in names], "tabla string, id bigint, nombre string")
    found = {(x["id_a"], x["id_b"]): x["similitud"] for x in similar_names(table, threshold).collect()}
    assert found == pytest.approx(expected)
