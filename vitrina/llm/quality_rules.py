"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs suit no corpus that mixes languages and sources. Here every
(language, source) keeps a quantile sketch of each text measure. Sketches merge,
so the limits of a language and of the whole corpus come from the same ones. The
limits of a source are mixed with those of its language, and these with those of
the corpus, by numbers of documents: the more documents a group has, the more its
own limits count, and no single document changes them much. A document is rejected if a measure lies far
above the upper quartile of its group, counted in quartile distances.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.words import Words, chained, mix, pieces, span_hashes, words

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Measures with the least distance between quartiles that counts, so that a
# measure which is zero in most documents still leaves some room.
MEASURES = {
    "symbols_per_word": 0.02,
    "chars_per_word": 0.25,
    "repeated_lines": 0.09,
    "repeated_words": 0.09,
}
QUARTILE_DISTANCES = 5.0
PRIOR_DOCUMENTS = 100  # documents that the limits of the wider group count for


def _within(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of set flags in each span first[t]..first[t+1]."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[first])


def _lines(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those of them that equal an earlier line of their text."""
    n_texts = len(w.offsets) - 1
    if not len(w.starts):
        return np.zeros(n_texts, np.int64), np.zeros(n_texts, np.int64)
    breaks = np.flatnonzero(w.data == 0x0A)
    starts = np.union1d(w.offsets[:-1][np.diff(w.offsets) > 0], breaks + 1)
    starts = starts[starts < len(w.data)]
    ends = np.append(starts[1:], len(w.data))
    ends = ends - (w.data[ends - 1] == 0x0A)
    filled = np.searchsorted(w.starts, ends) > np.searchsorted(w.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(w.offsets, starts, side="right") - 1
    keys = span_hashes(w.data, starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, once = np.unique(keys, return_index=True)
    lines = np.bincount(text, minlength=n_texts)
    return lines, lines - np.bincount(text[once], minlength=n_texts)


def _repeated_words(w: Words, size: int = 3) -> np.ndarray:
    """Words inside ``size``-word windows that occur twice or more in their text."""
    runs = chained(w.hashes, size)
    repeated = np.zeros(len(w.hashes), bool)
    if len(runs):
        text = np.repeat(np.arange(len(w.counts), dtype=np.uint64), w.counts)
        whole = text[:len(runs)] == text[size - 1:]
        keys = runs[whole] ^ mix(text[:len(runs)][whole] + np.uint64(1))
        order = np.argsort(keys)
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[order[1:]] == keys[order[:-1]]
        at = np.flatnonzero(whole)[order[same[1:] | same[:-1]]]
        for k in range(size):
            repeated[at + k] = True
    return _within(repeated, w.first)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            w = words(piece.column("text"))
            at = w.offsets
            chars = np.zeros(len(w.data) + 1, np.int64)
            np.cumsum((w.data & 0xC0) != 0x80, out=chars[1:])
            in_words = np.concatenate(([0], np.cumsum(chars[w.ends] - chars[w.starts])))
            lines, repeated = _lines(w)
            counts = [w.counts, np.diff(in_words[w.first]), _within(SYMBOLS[w.data], at),
                      repeated, _repeated_words(w), lines]
            kept = [piece.column(c) for c in ("row", "id", "lang", "source")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c.astype(np.int64)) for c in counts)],
                                             ["row", "id", "lang", "source", *_COUNTS])


def _ratios() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / n,
        "chars_per_word": F.col("word_chars") / n,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / n,
    }


def _limits(sketches: DataFrame, suffix: str) -> list[Column]:
    """The largest value that each measure may take, from its merged sketch."""
    limits = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        limits.append((high + QUARTILE_DISTANCES * F.greatest(high - low, F.lit(least))).alias(name + suffix))
    return [F.col(c) for c in sketches.columns if c not in MEASURES] + limits


def thresholds(measured: DataFrame) -> DataFrame:
    """One row per language and source with the limit of every measure.

    A group's own limits weigh as much as it has documents, those of its language
    as much as ``PRIOR_DOCUMENTS``; a language's are mixed with the corpus's alike.
    """
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    total = F.sum("documents").alias("documents")
    by_source = stored(measured.groupBy("lang", "source").agg(
        F.count("*").alias("documents"),
        *(F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in _ratios().items())), "quantiles")
    by_lang = by_source.groupBy("lang").agg(total, *merged)
    overall = by_source.agg(total, *merged).where("documents > 0")
    overall = overall.select(*_limits(overall, "")).first() or dict.fromkeys(MEASURES)
    by_lang = by_lang.withColumnsRenamed({"lang": "of", "documents": "in_lang"})
    by_source, by_lang = by_source.select(*_limits(by_source, "")), by_lang.select(*_limits(by_lang, "_lang"))

    def mixed(own: str, documents: str, wider: Column) -> Column:
        share = F.col(documents) / (F.col(documents) + PRIOR_DOCUMENTS)
        return share * F.col(own) + (1 - share) * wider

    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of"))).select(
        F.col("lang").alias("for_lang"), F.col("source").alias("for_source"),
        *(mixed(m, "documents", mixed(m + "_lang", "in_lang", F.lit(overall[m]))).alias("most_" + m) for m in MEASURES))


def quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Measure every document and judge it by the thresholds of its group.

    Returns one row per input row: ``id_column``; the counts ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (words in three-word windows
    that occur twice or more), ``n_lines``; ``base_failed``, under 50 words or
    over half of them repeated; ``failed_measures``, those above their threshold;
    ``kept``; and ``row``, a hash of id and text that names the row.

    A null, empty or blank text counts zero everywhere and fails the base rule.
    A null language or source is a group of its own. Repeated rows are judged
    alike, an empty table gives an empty result, other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.col(lang_column).alias("lang"), F.col(source_column).alias("source"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.drop("text").schema)
    measured = stored(source.withColumn("row", F.xxhash64("id", "text")).mapInArrow(
        _measure, f"row bigint, {kinds}, " + ", ".join(f"{c} bigint" for c in _COUNTS)), "measures")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Documents that fail anyway say nothing about what is usual.
    limits = thresholds(measured.where(~base_failed))
    over = F.array_compact(F.array(*(F.when(ratio > F.col("most_" + name), F.lit(name))
                                     for name, ratio in _ratios().items())))
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("for_lang"))
                           & F.col("source").eqNullSafe(F.col("for_source")), "left")
    return judged.select(
        F.col("id").alias(id_column), *_COUNTS, base_failed.alias("base_failed"), over.alias("failed_measures"),
        (~base_failed & (F.size(over) == 0)).alias("kept"), "row")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality` keeps, with all their columns.

    Null and empty texts go, repeated rows stay or go together, an empty table
    gives an empty result.
    """
    good = quality(docs).where("kept").select("row")
    return docs.join(good, F.xxhash64(docs["doc_id"], docs["text"]) == good["row"], "left_semi")
