"""Streaming jobs survive a stop and restart, and a replayed micro-batch.

The sales rows below are made up for the tests.
"""

import datetime as dt
import time
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from vitrina import schemas as S
from vitrina.operators.cleaning import clean_table
from vitrina.plans import incremental
from vitrina.streaming import jobs as streams
from vitrina.streaming.sinks import append_new_rows, unknown_rows

SALES_COLUMNS = [f.name for f in S.SOURCE_SCHEMAS[S.SALES].fields]


def made_up_sales(spark, ids, day):
    rows = [(i, (i or 0) % 3 or None, 1, 1, day, None if (i or 0) % 4 == 0 else "10:00:00", 1,
             Decimal("100.00"), Decimal("0.00"), "Tarjeta", "Web") for i in ids]
    return spark.createDataFrame(rows, S.SOURCE_SCHEMAS[S.SALES])


def arrive(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def rows_of(df):
    return sorted(map(tuple, df.select(*SALES_COLUMNS).collect()), key=str)


def test_restart_resumes_without_loss_or_duplicates(spark, tmp_path):
    landing, table, chk = (str(tmp_path / n) for n in ("landing", "table", "chk"))
    d1, d2 = dt.date(2024, 3, 1), dt.date(2023, 12, 20)
    batches = [made_up_sales(spark, range(0, 5), d1), made_up_sales(spark, range(3, 8), d1),
               made_up_sales(spark, range(0, 4), d2), made_up_sales(spark, range(6, 10), d1)]
    for b in batches[:2]:
        arrive(b, landing)
    streams.keep_clean_sales(spark, streams.file_stream(spark, landing, S.SALES), table, chk)
    for b in batches[2:]:
        arrive(b, landing)
    streams.keep_clean_sales(spark, streams.file_stream(spark, landing, S.SALES), table, chk)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2]).unionByName(batches[3])
    assert rows_of(streams.read_clean_sales(spark, table)) == rows_of(clean_table(everything))


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    batch = made_up_sales(spark, range(0, 6), dt.date(2024, 5, 5))
    assert append_new_rows(spark, batch, table, "fec_trans", 0).count() == 6
    first = rows_of(streams.read_clean_sales(spark, table))
    # A replay of batch 0 still reports its new rows but stores nothing twice.
    assert append_new_rows(spark, batch, table, "fec_trans", 0).count() == 6
    assert rows_of(streams.read_clean_sales(spark, table)) == first
    # The same rows in a later batch are copies: nothing new.
    assert append_new_rows(spark, batch, table, "fec_trans", 1).count() == 0
    assert rows_of(streams.read_clean_sales(spark, table)) == first


def test_new_rows_are_stored_without_other_copies_of_the_batch(spark, tmp_path):
    copies = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(copies.glob("rdd-*"))
    table, day = str(tmp_path / "table"), dt.date(2024, 5, 5)
    for batch_id, new in enumerate((6, 2)):  # the second batch sends four of the first one's rows again, and one row twice
        batch = made_up_sales(spark, [*range(4 * batch_id // 2, 6 + 2 * batch_id), 5], day)
        assert append_new_rows(spark, batch, table, "fec_trans", batch_id).count() == new
    assert len(rows_of(streams.read_clean_sales(spark, table))) == 8
    assert set(copies.glob("rdd-*")) == before


def test_arriving_rows_are_moved_without_digests(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (2, "b")], "day long, t string")
    found = unknown_rows(rows.selectExpr("day", "struct(day, t) AS _row"), None, ["day"], 2)
    above, below = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(day")
    assert "sha2" in above and "sha2" not in below
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))


def test_keyed_merge_is_idempotent_and_newest_wins(spark, tmp_path):
    path = str(tmp_path / "keyed")
    schema = "k long, fec date, v long"
    incremental.create_keyed_table(spark.createDataFrame([(1, dt.date(2024, 1, 2), 10)], schema), path, ["k"])
    late = spark.createDataFrame([(1, dt.date(2024, 1, 1), 99), (2, dt.date(2024, 1, 1), 5)], schema)
    for _ in range(2):
        incremental.merge_latest_into_keyed_table(spark, path, late, ["k"], ["fec"])
    got = sorted(map(tuple, incremental.read_keyed_table(spark, path, ["k", "fec", "v"]).collect()))
    assert got == [(1, dt.date(2024, 1, 2), 10), (2, dt.date(2024, 1, 1), 5)]


def test_merged_counts_are_written_where_they_were_compared(spark, tmp_path, monkeypatch):
    path, columns = str(tmp_path / "latest"), "k long, fec long, v string"
    incremental.create_keyed_table(spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, 5, "c")], columns), path, ["k"])
    monkeypatch.setattr(incremental, "clustered", None)  # would move all rows of the touched buckets again
    arrived = spark.createDataFrame([(1, 4, "old"), (2, 6, "new"), (2, 7, "newest"), (4, 1, "first")], columns)
    for _ in range(2):
        incremental.merge_latest_into_keyed_table(spark, path, arrived, ["k"], ["fec"])
        found = incremental.read_keyed_table(spark, path, ["k", "v"]).collect()
        assert sorted(map(tuple, found)) == [(1, "a"), (2, "newest"), (3, "c"), (4, "first")]


def test_rerunning_a_cut_replaces_only_its_partition(spark, tmp_path):
    path = str(tmp_path / "history")
    schema = "fecha_corte date, id_miembro long, score int"
    first = spark.createDataFrame([(dt.date(2024, 1, 7), 1, 1), (dt.date(2024, 1, 14), 1, 2)], schema)
    incremental.replace_partitions(first, path, ["fecha_corte"])
    rerun = spark.createDataFrame([(dt.date(2024, 1, 14), 1, 5)], schema)
    incremental.replace_partitions(rerun, path, ["fecha_corte"])
    got = sorted(map(tuple, spark.read.schema(schema).parquet(path)
                     .select("fecha_corte", "id_miembro", "score").collect()))
    assert got == [(dt.date(2024, 1, 7), 1, 1), (dt.date(2024, 1, 14), 1, 5)]


def test_continuous_trigger_processes_arrivals(spark, tmp_path):
    landing, table, chk = (str(tmp_path / n) for n in ("landing", "table", "chk"))
    batch = made_up_sales(spark, range(0, 6), dt.date(2024, 6, 1))
    arrive(batch, landing)
    query = streams.keep_clean_sales(spark, streams.file_stream(spark, landing, S.SALES), table, chk,
                                     interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(streams.read_clean_sales(spark, table)) == rows_of(clean_table(batch))


def test_late_sales_of_closed_days_are_stored(spark, tmp_path):
    landing, table, totals, late, progress, chk = (str(tmp_path / n) for n in ("in", "sales", "totals", "late", "progress", "chk"))

    def day(n):
        return dt.date(2024, 3, n)

    arrive(made_up_sales(spark, range(0, 3), day(1)).union(made_up_sales(spark, range(3, 5), day(10))), landing)
    # Days before the 7th are closed now: two new sales of the 1st are late, the copy of a counted one is not new.
    arrive(made_up_sales(spark, range(2, 5), day(1)).union(made_up_sales(spark, range(5, 9), day(8)))
           .union(made_up_sales(spark, [9], day(12))).union(made_up_sales(spark, [10], None)), landing)
    arrive(made_up_sales(spark, range(20, 21), day(2)), landing)
    for _ in range(2):  # the second start finds nothing new
        streams.keep_closed_daily_totals(spark, streams.file_stream(spark, landing, S.SALES), table, totals, late, progress, chk)
        got = {r["fec_trans"]: tuple(r)[2:] for r in streams.read_closed_daily_totals(spark, totals, late).collect()}
        assert got == {day(1): (300, 3, 3, 2, 200), day(8): (400, 4, 4, 0, 0), day(2): (0, 0, 0, 1, 100)}
    assert sorted(r["id_trans"] for r in spark.read.parquet(late).collect()) == [3, 4, 20]


def test_upsert_rewrites_only_touched_id_ranges(spark, tmp_path):
    path = str(tmp_path / "fact")
    day = dt.date(2024, 3, 1)

    def files():
        return {f.name for f in tmp_path.glob("fact/_bucket=[0-3]/*.parquet")}

    incremental.create_sales_fact(path, made_up_sales(spark, range(50), day).withColumn("_at", F.lit(0)), ["_at"], 10)
    before = files()
    load = made_up_sales(spark, [47, 50, 51, None], day).withColumns({"qty_vendida": F.lit(5).cast("long"), "_at": F.lit(1)})
    for _ in range(2):  # merging a load again changes nothing
        incremental.upsert_sales_fact(spark, path, load, ["_at"], 10)
        rows = [(r["id_trans"], r["qty_vendida"]) for r in spark.read.parquet(path).collect()]
        assert len(rows) == 53 and {i for i, n in rows if n == 5} == {47, 50, 51, None}
    assert before and files() == before
