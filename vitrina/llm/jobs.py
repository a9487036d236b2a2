"""One function per corpus query over a folder of Parquet tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.decontamination import benchmark_matches
from vitrina.llm.extraction import extract
from vitrina.llm.licences import known_licences, licence_matches
from vitrina.llm.line_runs import without_repeated_runs
from vitrina.llm.near_duplicates import near_duplicates
from vitrina.llm.packing import pack
from vitrina.llm.quality_rules import quality
from vitrina.llm.resharding import ROW_BYTES, reshard
from vitrina.llm.toxicity import learned, toxicity

SHARDS = 40


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def token_ranks(folder: str | None = None) -> str:
    """The byte-pair ranks in the tokenizer folder, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def special_tokens(folder: str | None = None) -> dict[str, int]:
    """The strings with an id of their own in the tokenizer that the ranks belong to."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def resharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, with as few bytes moved as possible."""
    shards = reshard(spark, f"{source_dir}/documents.parquet", SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("_shard").cast("int").alias("shard"), F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licence_matches(table(spark, source_dir, "documents"), known_licences(spark))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles; one of each is kept."""
    groups = near_duplicates(table(spark, source_dir, "documents"), shingle=4)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document and whether it passes the rules of its language and source."""
    return quality(table(spark, source_dir, "documents")).drop("row")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with their place and similarity."""
    return benchmark_matches(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")).drop("row")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without later copies of line runs that repeat across the corpus."""
    return without_repeated_runs(table(spark, source_dir, "documents")).select("doc_id", "text", "removed_lines")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of 2048, one row per piece."""
    pieces = pack(table(spark, source_dir, "documents"), token_ranks(), special_tokens=special_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones.

    A fifth, by a checksum of the id, is held out to measure the classifier.
    """
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    classifier = learned(docs, table(spark, source_dir, "labels").where(~held_out))
    return toxicity(docs, classifier).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")
