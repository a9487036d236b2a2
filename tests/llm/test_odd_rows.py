"""Every operator on odd rows and on empty tables."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
from odd_rows import SCHEMA, odd_documents

import corpus_pipeline
from vitrina.llm.decontamination import benchmark_matches, without_benchmark
from vitrina.llm.extraction import extract
from vitrina.llm.jobs import token_ranks
from vitrina.llm.licences import known_licences, licence_matches
from vitrina.llm.line_runs import without_repeated_runs
from vitrina.llm.near_duplicates import near_duplicates
from vitrina.llm.packing import pack
from vitrina.llm.quality_rules import quality
from vitrina.llm.resharding import reshard

ITEMS = "item_id bigint, text string"


def test_one_row_per_input_row(spark):
    docs = odd_documents(spark)
    n = docs.count()
    assert near_duplicates(docs).count() == n
    assert quality(docs).count() == n
    assert without_repeated_runs(docs).count() == n
    assert extract(docs.withColumnRenamed("text", "html"), keep=("doc_id",)).count() == n
    first = pack(docs, token_ranks()).where("start = 0")
    assert first.count() == n


def test_repeated_and_unnamed_rows_share_a_group(spark):
    rows = near_duplicates(odd_documents(spark)).where("n_shingles = 76").collect()
    assert {r["component_id"] for r in rows} == {5} and len(rows) == 4
    blank = near_duplicates(odd_documents(spark)).where("n_shingles = 0").collect()
    assert all(r["doc_id"] == r["component_id"] for r in blank)


def test_benchmark_rows_without_use(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, None), (2, ""), (3, "words in none"), (None, docs.first()["text"])], ITEMS)
    assert benchmark_matches(docs, items).count() == 0
    assert benchmark_matches(docs, items.limit(0)).count() == 0
    assert without_benchmark(docs, items).count() == docs.count()


@pytest.mark.parametrize("stage", [s[1] for s in corpus_pipeline.STAGES], ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stages_keep_the_columns(spark, stage, tmp_path):
    spark.createDataFrame([(1, "w1 w2 w3 w4 w5 w6 w7")], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = odd_documents(spark)
    for table in (docs, docs.limit(0)):
        result = stage(spark, table, str(tmp_path))
        result.collect()
        assert stage is corpus_pipeline.packing or result.columns == docs.columns


def test_resharding_carries_odd_and_repeated_rows(spark, tmp_path):
    docs = odd_documents(spark)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = reshard(spark, f"{tmp_path}/documents.parquet", 4)
    assert found.columns == [*docs.columns, "_shard", "_slot"]
    assert found.drop("_shard", "_slot").exceptAll(docs).isEmpty() and found.count() == docs.count()


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    results = [
        near_duplicates(empty), quality(empty), without_repeated_runs(empty), licence_matches(empty, known_licences(spark)),
        pack(empty, token_ranks()), reshard(spark, f"{tmp_path}/documents.parquet", 4),
        benchmark_matches(empty, spark.createDataFrame([(1, "a b c d e f g")], ITEMS))]
    assert [r.count() for r in results] == [0] * len(results)
