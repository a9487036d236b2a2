"""Runs of lines that occur again later in the corpus.

The lines of all documents are read as one sequence of line ids. Prefix
doubling names every stretch of 1, 2, 4, ... lines: a stretch of 2n lines is
named by the names of its two halves, so equal names mean equal stretches.
Two overlapping stretches then name a run of any length, and the suffixes that
share the name of a run are an interval of the suffix array whose common prefix
covers that run. Such intervals are found by grouping on the name, so the
suffixes never have to be put in order, nor a hot interval into one task.

Passages are often pasted into the middle of a long line, where no whole line
repeats. So a line here ends at a line break or after a sentence. Only the
first sentence of such a passage, joined to the words before it, is not a line
of its own: the run inside the passage is that much shorter, which is why
runs of fewer words count than the passages to be found have.

A line that occurs once cannot be part of a repeated run. Only repeated lines
enter the doubling, and lines that occur once cut the sequence into pieces.

Some passages hold too few whole lines: those with long sentences, or without
full stops. They are looked for by words. Of every n words in a row the one with
the smallest hash is an anchor, and the n words from each anchor on are compared.
A passage of 2n - 1 words has the same anchor among its first n words wherever it
stands, so one of its stretches always meets its copy.

Lines and anchors are found in one pass over the texts in Arrow tasks, which
takes a fraction of the time that array functions need for every word. All
that follows are joins and groupings of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.storage import stored
from vitrina.llm.words import WHITE_SPACE, pieces, runs_of, sequence_hashes, span_hashes, text_buffer

BROADCAST_BYTES = 64 * 1024 * 1024
# A shorter sentence stays with the next one: alone it would repeat by chance everywhere.
SENTENCE_BYTES = 24

_STOPS = np.isin(np.arange(256), list(b".!?\n"))
# The full stop, exclamation and question mark of Chinese and Japanese, in UTF-8.
_WIDE_STOPS = [0xE38082, 0xEFBC81, 0xEFBC9F]


def _line_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where lines begin and end; every text begins a line, and nothing is lost between them."""
    stop = np.flatnonzero(_STOPS[data])
    begin = np.maximum(np.append(0, stop[:-1] + 1)[:len(stop)], offsets[np.searchsorted(offsets, stop, side="right") - 1])
    after = data[np.minimum(stop + 1, len(data) - 1)]
    ends = (data[stop] == ord("\n")) | ((stop - begin >= SENTENCE_BYTES) & ((after == ord(" ")) | (after == ord("\t"))))
    wide = np.flatnonzero((data == 0x81) | (data == 0x82) | (data == 0x9F))
    wide = wide[wide >= 2]
    code = (data[wide - 2].astype(np.int64) << 16) | (data[wide - 1].astype(np.int64) << 8) | data[wide]
    return np.unique(np.concatenate([offsets, stop[ends] + 1, wide[np.isin(code, _WIDE_STOPS)] + 1]))


def _anchors(hashes: np.ndarray, left: np.ndarray, n: int) -> np.ndarray:
    """Words with the smallest hash of ``n`` in a row, if ``n`` words follow from there.

    ``left`` counts the words from each one to the end of its text.
    """
    if len(hashes) < n:
        return np.empty(0, np.int64)
    place = np.uint64(2**32 - 1)
    least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    # The least of 2, 4, 8 ... keys is that of two halves; two overlapping ones give the least of any number.
    reach = 1
    while reach < n:
        step = min(reach, n - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    found = (least[left[:len(least)] >= n] & place).astype(np.int64)
    found = found[np.diff(found, prepend=-1) != 0]
    return found[left[found] >= n]


def _marks(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Lines with a word, and the ``n`` words from each anchor on (``words`` is null for these)."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, offsets = text_buffer(piece.column("text"))
            if not len(data):
                continue
            bounds = _line_bounds(data, offsets)
            starts, ends = runs_of(~WHITE_SPACE[data], bounds)
            first = np.searchsorted(starts, bounds)
            line = np.flatnonzero(np.diff(first))
            if not len(line):
                continue
            hashes = span_hashes(data, np.append(starts, starts[first[line]]), np.append(ends, ends[first[line + 1] - 1]))
            hashes, names = hashes[:len(starts)], hashes[len(starts):]

            text = np.searchsorted(offsets, bounds[line], side="right") - 1
            number = np.arange(len(line)) - np.searchsorted(text, text)

            upto = np.searchsorted(starts, offsets)
            left = np.repeat(upto[1:], np.diff(upto)) - np.arange(len(starts))
            anchor = _anchors(hashes, left, n)
            anchor_text = np.searchsorted(offsets, starts[anchor], side="right") - 1
            # A stretch ends where the next word begins, or with the text.
            follows = np.where(left[anchor] > n, np.append(starts, 0)[anchor + n], offsets[anchor_text + 1])

            owner = np.append(text, anchor_text)
            begin = np.append(bounds[line], starts[anchor]) - offsets[owner]
            end = np.append(bounds[line + 1], follows) - offsets[owner]
            name = np.append(names, sequence_hashes(hashes, anchor, anchor + n))
            is_line = np.arange(len(owner)) < len(line)
            count = np.append(np.diff(first)[line], np.zeros(len(anchor), np.int64))
            yield pa.RecordBatch.from_arrays([
                piece.column("row").take(pa.array(owner)), piece.column("id").take(pa.array(owner)),
                pa.array(np.append(number, anchor)), pa.array(begin), pa.array(end), pa.array(name.view(np.int64)),
                pa.array(count, mask=~is_line)], ["row", "id", "n", "first", "last", "name", "words"])


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Every shortest run of at least ``min_words`` words, from each line on and back.

    A longer repeated run is covered by the shortest ones inside it.
    """
    in_doc = Window.partitionBy("row").orderBy("n")
    # Neighbours in the document stay neighbours in a piece; ``upto`` counts words.
    seq = lines.withColumns({"piece": F.col("n") - F.row_number().over(in_doc), "upto": F.sum("words").over(in_doc)})
    seq = seq.withColumn("before", F.col("upto") - F.col("words"))
    forward = Window.partitionBy("row", "piece").orderBy("before")
    levels = range(min_words.bit_length())
    seq = seq.withColumn("name0", F.col("name"))
    for k in levels[1:]:
        half = F.lead(f"name{k - 1}", 2 ** (k - 1)).over(forward)
        seq = seq.withColumn(f"name{k}", F.when(half.isNotNull(), F.xxhash64(f"name{k - 1}", half)))
    seq = seq.withColumns({f"back{k}": F.lag(f"name{k}", 2**k - 1).over(forward) for k in levels})

    backward = Window.partitionBy("row", "piece").orderBy("upto")
    ends = F.struct("n", "last", "upto", *(f"back{k}" for k in levels))
    starts = F.struct("n", "first", "before", *(f"name{k}" for k in levels))
    seq = seq.withColumns({"start": starts, "end": ends})
    seq = seq.withColumn("reach", F.last("end").over(forward.rangeBetween(0, min_words - 1)))
    seq = seq.withColumn("origin", F.first("start").over(backward.rangeBetween(1 - min_words, 0)))
    both = seq.select("row", "id", F.explode(F.array(
        F.struct(F.col("start"), F.col("reach").alias("end")), F.struct(F.col("origin").alias("start"), F.col("end")))).alias("run"))
    count = F.col("run.end.n") - F.col("run.start.n") + 1
    name = F.coalesce(*(F.when(count >= 2**k, F.xxhash64(count, F.col(f"run.start.name{k}"), F.col(f"run.end.back{k}")))
                        for k in reversed(levels)))
    return (
        both.where(F.col("run.end.upto") - F.col("run.start.before") >= min_words)
        .select("row", "id", F.col("run.start.first").alias("first"), F.col("run.end.last").alias("last"), name.alias("name"))
        .distinct()
    )


def _later_copies(runs: DataFrame) -> DataFrame:
    """Runs whose name an earlier run has, joined where they touch."""
    original = (
        runs.groupBy("name").agg(F.min(F.struct("id", "row", "first")).alias("place"), F.count("*").alias("copies"))
        .where("copies > 1").select("name", F.col("place.row").alias("original_row"), F.col("place.first").alias("original_first"))
    )
    later = runs.drop("id").join(original, "name").where("row != original_row or first != original_first")
    in_doc = Window.partitionBy("row").orderBy("first", "last")
    so_far = F.max("last").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    joined = later.withColumn("opens", F.coalesce((F.col("first") > so_far).cast("int"), F.lit(1)))
    return (
        joined.withColumn("run", F.sum("opens").over(in_doc))
        .groupBy("row", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  min_words: int = 24) -> DataFrame:
    """Maximal runs of lines, of ``min_words`` words or more, and passages that repeat earlier ones.

    Earlier means in a document with a smaller id (null first), or further up
    in the same document; that first copy is not returned. Lines are equal if
    all their characters are, but for white space around them; lines without a
    word are skipped in comparisons. Returns ``row``, a hash of id and text that
    names the document row, and where the run stands in the text's UTF-8 bytes,
    from ``first`` up to but not including ``last``.

    A null or empty text has no runs. Fully repeated rows count as one row and
    share its runs. Other columns are ignored.
    """
    source = docs.select(F.xxhash64(id_column, text_column).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    marks = stored(source.mapInArrow(
        lambda batches: _marks(batches, min_words),
        f"row bigint, id {id_type}, n bigint, first bigint, last bigint, name bigint, words bigint"), "marks")
    lines = marks.where("words is not null")
    repeated = lines.groupBy("name").count().where("count > 1").select("name")
    runs = _runs(lines.join(repeated, "name", "left_semi").dropDuplicates(["row", "n"]), min_words)
    stretches = marks.where("words is null").select(runs.columns)
    return _later_copies(stored(runs, "runs").unionByName(stretches))


def without_repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          min_words: int = 24, count_column: str = "removed_lines") -> DataFrame:
    """``docs`` with later copies of repeated line runs and passages deleted from the text.

    Every repeated passage of ``2 * min_words - 1`` words or more is found,
    wherever its lines and sentences end. Of one with few whole lines, fewer
    than ``min_words`` words can stay at each end.

    Adds ``count_column``, the number of lines removed, whole or in part; a column
    of that name is replaced. All other columns and rows stay as they are; a text
    that was repeated as a whole becomes empty. Null and empty texts stay, fully
    repeated rows are cut alike, an empty table gives an empty result.
    """
    runs = repeated_runs(docs, id_column, text_column, min_words)
    cuts = stored(runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs")), "cuts")
    # A small table of cuts goes to the texts; with a larger one the texts are shuffled.
    size = cuts.agg(F.sum(48 + 32 * F.size("runs"))).first()[0] or 0
    cuts = F.broadcast(cuts) if size <= BROADCAST_BYTES else cuts
    text, cut = docs[text_column], cuts["runs"]

    def parts(begin, end):
        # The text is passed in as an array's only element, so that its bytes are copied once, not for each part.
        return F.flatten(F.transform(F.array(text.cast("binary")), lambda whole: F.zip_with(
            begin, end, lambda a, b: F.substring(whole, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))))

    zero, length = F.array(F.lit(0).cast("long")), F.array(F.octet_length(text).cast("long"))
    joined = F.array_join(parts(F.concat(zero, cut["last"]), F.concat(cut["first"], length)), "")
    # Without the last line, the line break before it separates nothing.
    joined = F.when(text.endswith("\n"), joined).otherwise(F.regexp_replace(joined, r"\n\z", ""))
    removed = F.aggregate(parts(cut["first"], cut["last"]), F.lit(0), lambda n, part: n + F.regexp_count(part, F.lit(r"[^\n]+")))
    both = docs.join(cuts, F.xxhash64(docs[id_column], text) == cuts["row"], "left")
    return both.select(
        *(F.when(cut.isNull(), text).otherwise(joined).alias(c) if c == text_column else docs[c] for c in docs.columns if c != count_column),
        F.when(cut.isNull(), 0).otherwise(removed).alias(count_column))
