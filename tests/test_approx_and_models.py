"""Approximate, sampled and model-based tables, checked against exact values
computed by brute force on the small odd-rows tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck_connection
from vitrina import jobs
from vitrina.plans import approximate


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def con(folder):
    return duck_connection(folder)


def test_distinct_visitors_within_five_percent(spark, folder, con):
    got = {(r.canal, r.categoria): r for r in jobs.approx_visitantes_distintos(spark, folder).collect()}
    exact = con.execute("""
        WITH v AS (SELECT DISTINCT * FROM mkt_visitas_canal),
             a AS (SELECT DISTINCT * FROM mstr_articulos)
        SELECT v.canal_visita, COALESCE(a.id_categ_n1, 'SIN_DATO'), COUNT(*), COUNT(DISTINCT v.id_miembro)
        FROM v JOIN a ON v.art_id = a.art_id GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for canal, cat, visits, visitors in exact:
        row = got[(canal, cat)]
        assert row.visitas == visits
        assert abs(row.visitantes_aprox - visitors) <= 0.05 * visitors + 1


def test_quantiles_are_values_within_rank_error(spark, folder):
    fact = jobs.fact_ventas(spark, folder)
    values = {}
    for r in fact.where(F.col("vr_venta_neto").isNotNull()).select("canal_venta", "vr_venta_neto").collect():
        values.setdefault(r.canal_venta, []).append(r.vr_venta_neto)
    for row in jobs.approx_cuantiles_venta(spark, folder).collect():
        vals = sorted(values[row.canal_venta])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            at_most = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * n <= at_most <= (q + 0.01) * n + 1


def test_heavy_hitters(spark, folder, con):
    total = con.execute("SELECT COUNT(*) FROM (SELECT DISTINCT * FROM mkt_visitas_canal) v").fetchall()[0][0]
    counts = dict(con.execute(
        "SELECT art_id, COUNT(*) FROM (SELECT DISTINCT * FROM mkt_visitas_canal) v GROUP BY 1").fetchall())
    got = {r.art_id: r.visitas_aprox for r in jobs.approx_productos_mas_visitados(spark, folder).collect()}
    for art, n in counts.items():
        if n >= 0.01 * total:
            assert art in got
        if n < 0.005 * total:
            assert art not in got
    assert all(abs(v - counts[a]) <= 0.001 * total for a, v in got.items())
    assert 100007 in got


def test_sample_is_reproducible_and_sized(spark, folder):
    fact = jobs.fact_ventas(spark, folder)
    a = approximate.muestra_ventas_por_canal(fact, 0.05, seed=7)
    b = approximate.muestra_ventas_por_canal(fact.repartition(13), 0.05, seed=7)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    per_channel = {r.canal_venta: r["count"] for r in fact.groupBy("canal_venta").count().collect()}
    sampled = {r.canal_venta: r["count"] for r in a.groupBy("canal_venta").count().collect()}
    for channel, n in per_channel.items():
        k = sampled.get(channel, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(0.05 * n) + 1
    assert a.exceptAll(fact).count() == 0


def test_approximate_rfm_scores_ties_equally(spark, folder):
    rows = jobs.rfm_aproximado(spark, folder).collect()
    by_recency = {}
    for r in rows:
        assert 1 <= r.score_r <= 5 and 1 <= r.score_f <= 5 and 1 <= r.score_m <= 5
        by_recency.setdefault(r.recency, set()).add(r.score_r)
    assert all(len(s) == 1 for s in by_recency.values())
    assert len({r.segmento_cliente for r in rows}) >= 2


def test_kmeans_assigns_every_member_once(spark, folder):
    df = jobs.kmeans_segmentos_rfm(spark, folder)
    metrics = jobs.rfm_metricas(spark, folder)
    assert df.count() == metrics.count() == df.select("id_miembro").distinct().count()
    assert {r.segmento_kmeans for r in df.select("segmento_kmeans").distinct().collect()} == {1, 2, 3, 4, 5}


def test_return_propensity_held_out(spark, folder):
    df = jobs.propension_devolucion(spark, folder)
    assert df.count() == jobs.fact_ventas(spark, folder).count()
    stats = df.agg(F.min("probabilidad_devolucion"), F.max("probabilidad_devolucion"),
                   F.avg("probabilidad_devolucion"), F.avg(F.col("devuelta").cast("double"))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert abs(stats[2] - stats[3]) < 0.05
    assert df.where(F.col("conjunto") == "prueba").count() > 0


def test_recommendations_are_ranked(spark, folder):
    rows = jobs.recomendaciones_productos(spark, folder).collect()
    assert rows
    per_member = {}
    for r in rows:
        per_member.setdefault(r.id_miembro, []).append((r.posicion, r.puntaje, r.art_id))
    for recs in per_member.values():
        recs.sort()
        assert [p for p, _, _ in recs] == list(range(1, len(recs) + 1)) and len(recs) <= 10
        assert all(recs[i][1] >= recs[i + 1][1] for i in range(len(recs) - 1))
        assert len({a for _, _, a in recs}) == len(recs)
