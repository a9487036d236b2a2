"""Secrets in documents, with false positives removed by a random forest.

Every long run of key characters that mixes letters and digits is a candidate,
and so is every value assigned to a word such as password, whatever it is made of.
Most are no secrets: checksums, identifiers, file names. A random forest
trained on labelled findings tells them apart by the candidate's length and
character transitions, how much of it is ordinary words, the path of the
document, and the words next to it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import pieces, runs_of, text_buffer

LEAST_LENGTH = 16
CONTEXT_BYTES = 80

_KEY_CHARACTERS = np.isin(np.arange(256), np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", np.uint8))

# Words that code, placeholders and file names are made of.
DICTIONARY = frozenset(
    "access account admin api application archive asset auth backup build bucket cache change class client cloud code "
    "common config content core data database default demo deploy description development device dist document dummy "
    "email engine example file final first folder function generated group hash header home host html image index "
    "input insert install item java json key lambda last library list local main manager master message model module "
    "name network node number object output package page param part password path placeholder plugin port private "
    "process prod product profile project public python query random read release remote replace report request "
    "resource response result root sample script secret select server service session setting source staging start "
    "static status storage string style system table target template temp test text thumb time token type update "
    "upload user utils value vendor version video view web with worker your".split())

# A value assigned to a credential word: in quotes, or up to the next white space.
_NAMED = re.compile(
    rb"""(?i)(?:token|secret|passw|pwd|passphrase|api.?key|access.?key|auth|bearer|credential|private)[\w-]{0,40}["']?[ \t]*\Z""")
_BEGINS = re.compile(rb"""(?::=|=>|[=:])[ \t]*["']?[^\s"'][^\r\n"']{4}""")
_VALUE = re.compile(
    rb"""(?::=|=>|[=:])[ \t]*(?:"([^"\r\n]{6,})"|'([^'\r\n]{6,})'|([^\s"'][^\s"']{4,}[^\s"',;])(?=[\s"',;]|\Z))""")

_CREDENTIAL = re.compile(r"(?i)\b\w*(?:token|secret|passw|pwd|api.?key|access.?key|auth|bearer|credential|private)\w*")
_IDENTIFIER = re.compile(
    r"(?i)\b(?:commit|sha\d*|md5|checksum|digest|revision|rev|etag|uuid|guid|integrity|build|blob|order|invoice|serial|"
    r"isbn|sku|part|model|ref|id|file|image)\b")
_SAMPLE_PATH = re.compile(r"(?i)(?:test|spec|example|sample|fixture|mock|demo|docs?|vendor|lock)")
_KINDS = str.maketrans({**{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"},
                        **{c: "0" for c in "0123456789"}})


def features(found: str, before: str, after: str, path: str | None) -> list[float]:
    """Numbers that describe one candidate in its surroundings."""
    kinds = found.translate(_KINDS)
    pairs = max(len(found) - 1, 1)
    change = sum(a != b for a, b in zip(kinds, kinds[1:])) / pairs
    repeated = sum(a == b for a, b in zip(found, found[1:])) / pairs
    known = sum(len(w) for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", found) if w.lower() in DICTIONARY)
    assigned = bool(re.search(r"[=:]\s*[\"']?$", before))
    return [
        float(len(found)), change, repeated, kinds.count("0") / len(found), kinds.count("A") / len(found),
        len(set(found)) / len(found), known / len(found), sum(found.count(c) for c in "/_-") / len(found),
        float(bool(_SAMPLE_PATH.search(path or ""))), float(bool(_CREDENTIAL.search(before))),
        float(bool(_IDENTIFIER.search(before))), float(bool(_IDENTIFIER.search(after))), float(assigned)]


def _spans(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Where candidates start and end. An assigned value replaces the runs inside it."""
    starts, ends = runs_of(_KEY_CHARACTERS[data], offsets)
    long = ends - starts >= LEAST_LENGTH
    whole = data.tobytes()
    spans = {}
    upto = 0
    for at in np.flatnonzero((data == ord("=")) | (data == ord(":"))).tolist():
        low, high = offsets[np.searchsorted(offsets, at, side="right") - 1:][:2].tolist()
        # Only a named value is read to its end, which may be far.
        if at < upto or not _BEGINS.match(whole, at, high) or not _NAMED.search(whole[max(low, at - CONTEXT_BYTES):at]):
            continue
        value = _VALUE.match(whole, at, high)
        if value:
            start, upto = value.span(value.lastindex)
            spans[start] = upto
    taken = sorted(spans.items())
    firsts = [start for start, _ in taken]
    for start, end in zip(starts[long].tolist(), ends[long].tolist()):
        at = bisect_right(firsts, start) - 1
        value = whole[start:end]
        if (at < 0 or taken[at][1] < end) and re.search(rb"\d", value) and re.search(rb"[A-Za-z]", value):
            spans[start] = end
    return sorted(spans.items())


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, offsets = text_buffer(piece.column("text"))
            rows, found = [], []
            paths = piece.column("path")
            for start, end in _spans(data, offsets):
                value = data[start:end].tobytes().decode()
                row = int(np.searchsorted(offsets, start, side="right")) - 1
                low, high = offsets[row], offsets[row + 1]
                before = data[max(low, start - CONTEXT_BYTES):start].tobytes().decode(errors="ignore")
                after = data[end:min(high, end + CONTEXT_BYTES)].tobytes().decode(errors="ignore")
                rows.append(row)
                found.append((len(data[low:start].tobytes().decode()), value,
                              features(value, before, after, paths[row].as_py())))
            at = pa.array(rows, pa.int64())
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id").take(at), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.list_(pa.float64()))], ["id", "start", "value", "features"])


def candidates(docs: DataFrame, id_column: str, text_column: str, path_column: str) -> DataFrame:
    """Every candidate: ``id_column``, ``start`` (characters before it), ``value``, ``features``."""
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.col(path_column).cast("string").alias("path"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        _candidates, f"id {kind}, start bigint, value string, features array<double>").withColumnRenamed("id", id_column)


def trained_filter(findings: DataFrame, most: int = 20_000) -> RandomForestClassificationModel:
    """A random forest from labelled findings.

    ``findings`` has ``text`` with a candidate in it, the ``path`` it came from,
    and ``is_secret``. Of a larger table the first ``most`` by a hash of the
    text are used. Rows with a null text or label are left out.
    """
    labelled = findings.select(F.col("is_secret").cast("double").alias("label"), "text", "path").dropna(
        subset=["label", "text"]).orderBy(F.xxhash64("text"), "text").limit(most)
    rows = candidates(labelled, "label", "text", "path").select("label", array_to_vector("features").alias("vector"))
    return RandomForestClassifier(featuresCol="vector", numTrees=60, maxDepth=8, seed=5).fit(rows)


def secrets(docs: DataFrame, model: RandomForestClassificationModel, id_column: str = "doc_id",
            text_column: str = "text", path_column: str = "source", least: float = 0.5) -> DataFrame:
    """Candidates that the model takes for secrets.

    Returns one row per secret: ``id_column``, ``start`` (characters before it),
    ``length``, ``masked`` (its first four characters), ``digest`` (SHA-256, to
    compare secrets without storing them) and ``score``.

    Null and empty texts have no candidates, a null path tells nothing, and
    repeated rows each give their secrets. An empty table gives an empty
    result. Other columns are ignored.
    """
    found = candidates(docs, id_column, text_column, path_column).withColumn("vector", array_to_vector("features"))
    score = vector_to_array("probability")[1]
    return model.transform(found).select(
        id_column, "start", F.length("value").cast("long").alias("length"),
        F.concat(F.substring("value", 1, 4), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("digest"), score.alias("score")).where(F.col("score") >= least)
