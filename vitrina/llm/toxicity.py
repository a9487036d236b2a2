"""Toxicity of texts by a small convolutional network, trained on all labelled texts.

A word's embedding is the sum of hashed embeddings of the word and of its first
letters, so inflected forms share what was learned of their stem. Filters over
one, two and three neighbouring words keep their strongest answer in the text,
wherever it stands, and a logistic layer turns those answers into a score. Only
the words of a text enter the score. How high it must be to flag a text is
calibrated for each language.

Training goes in rounds. In each, every partition of the labelled texts goes on
from the same weights, and the mean of what they change is where the next round
starts. So all texts are learned from, while no task holds more than a few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.words import NOT_ALPHANUMERIC, pieces, runs_of, span_hashes, text_buffer
from vitrina.session import checkpoint_root

STEMS = (4, 6)  # letters of a word's beginnings that have an embedding too
BUCKETS = 2**15  # numbered by 16 bits
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 12

ROUNDS, PASSES = 2, 3  # in each round, every text is read so many times
TEXTS_A_PART = 4000  # labelled texts that one task learns from in a round
BATCH = 32
RATE = 0.05
DROPPED = 0.9  # up to this share of a text's words is left out while training
UNIT = 2.0**30  # weights are added up as whole numbers of 1 / UNIT, so their order does not matter

CALIBRATION_PRIOR = 20.0  # texts of all languages that count towards each language's threshold
# Calibration counts texts by level: LEVELS on each side of an even chance, STEPS for each unit of log odds.
LEVELS, STEPS = 250, 10

# Words of a text, and of all texts, whose filter answers are held at once.
_SPAN, _WORDS_AT_ONCE = 2**15, 2**16
_GAP = max(WIDTHS)


class Network(NamedTuple):
    """Weights: embeddings, filters and their biases for each width, last layer."""

    embeddings: np.ndarray  # buckets x dimensions
    filters: list[np.ndarray]  # width x dimensions x filters
    biases: np.ndarray  # widths x filters
    last: np.ndarray  # widths x filters
    shift: np.ndarray


SHAPES = ((BUCKETS, DIMENSIONS), *((w, DIMENSIONS, FILTERS) for w in WIDTHS),
          (len(WIDTHS), FILTERS), (len(WIDTHS), FILTERS), (1,))
SQUARES = ((BUCKETS,), *SHAPES[1:])  # of gradients: one for each embedding and each other weight


class Classifier(NamedTuple):
    """A trained network, and the least score that flags a text of each language."""

    network: Network
    thresholds: dict[str, float]
    threshold: float  # for languages without labelled texts


def embedded_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The embedding rows of every word, and where each text's words begin."""
    data, offsets = text_buffer(column)
    if not len(data):
        return np.empty((0, 1 + len(STEMS)), np.int64), np.zeros(len(column) + 1, np.int64)
    starts, ends = runs_of(~NOT_ALPHANUMERIC[data], offsets)
    letters = np.flatnonzero((data & 0xC0) != 0x80)
    number = np.searchsorted(letters, starts)
    letters = np.append(letters, np.full(max(STEMS), len(data)))
    spans = [ends, *(np.minimum(ends, letters[number + n]) for n in STEMS)]
    parts = [(span_hashes(data, starts, end, fold_case=True) + np.uint64(i)) % np.uint64(BUCKETS)
             for i, end in enumerate(spans)]
    return np.stack(parts, axis=1).astype(np.int64), np.searchsorted(starts, offsets)


def _spread(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows for spans of words with words of zeros after each: every word's and every span's first."""
    begin = np.concatenate(([0], np.cumsum(lengths + _GAP)))
    return np.arange(lengths.sum()) + _GAP * np.repeat(np.arange(len(lengths)), lengths), begin


def _responses(network: Network, words: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """The answers of each width's filters from every row of spread spans on, without bias."""
    place, begin = _spread(lengths)
    x = np.zeros((begin[-1], DIMENSIONS), np.float32)
    for part in words.T:
        x[place] += network.embeddings[part]
    answers = []
    for bank in network.filters:
        z = x @ bank[0]
        for j in range(1, len(bank)):
            z[:-j] += x[j:] @ bank[j]
        answers.append(z)
    return answers


def _logits(network: Network, strongest: np.ndarray) -> np.ndarray:
    return np.einsum("wtf,wf->t", np.maximum(strongest, 0), network.last) + network.shift[0]


def _score_of(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.astype(float)))


def _read(network: Network, words: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
    """The filters' answers in all texts, a bounded number of words at a time.

    Long texts are read in spans. Yields each span's text, first word, first row
    and number of rows, and the answers in these rows.
    """
    texts, spans = len(first) - 1, np.maximum(1, -(-np.diff(first) // _SPAN))
    text = np.repeat(np.arange(texts), spans)
    low = first[text] + _SPAN * (np.arange(len(text)) - np.repeat(np.cumsum(spans) - spans, spans))
    high = np.minimum(low + _SPAN, first[text + 1])
    reach = np.minimum(high + max(WIDTHS) - 1, first[text + 1])  # filters look past the span's end
    start = 0
    while start < len(text):
        end = max(start + 1, int(np.searchsorted(reach, low[start] + _WORDS_AT_ONCE, side="right")))
        end = min(end, start + _WORDS_AT_ONCE)
        own = slice(start, end)
        lengths = reach[own] - low[own]
        index = np.arange(lengths.sum()) + np.repeat(low[own] - np.cumsum(lengths) + lengths, lengths)
        yield text[own], low[own], _spread(lengths)[1][:-1], np.maximum(high[own] - low[own], 1), _responses(
            network, words[index], lengths)
        start = end


def _log_odds(network: Network, column: pa.Array) -> np.ndarray:
    words, first = embedded_parts(column)
    strongest = np.full((len(WIDTHS), len(column), FILTERS), -np.inf, np.float32)
    for text, _, begin, rows, answers in _read(network, words, first):
        cuts = np.stack([begin, begin + rows], axis=1).ravel()
        for k, z in enumerate(answers):
            np.maximum.at(strongest[k], text, np.maximum.reduceat(z, cuts)[::2])
    return _logits(network, strongest + network.biases[:, None])


def scored(network: Network, column: pa.Array) -> np.ndarray:
    """The score of every text, from 0 to 1."""
    return _score_of(_log_odds(network, column))


def _arrays(flat: np.ndarray, shapes: tuple) -> list[np.ndarray]:
    """Parts of a flat array, by their shapes, that share its memory."""
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat[:ends[-1]], ends[:-1]), shapes)]


def _network(weights: np.ndarray) -> Network:
    embeddings, *filters, biases, last, shift = _arrays(weights, SHAPES)
    return Network(embeddings, filters, biases, last, shift)


def _untrained(seed: int) -> tuple[np.ndarray, int]:
    """Random weights and then the squares of their gradients, in rows; and where the squares begin."""
    random = np.random.default_rng(seed)
    sizes = [sum(int(np.prod(shape)) for shape in shapes) for shapes in (SHAPES, SQUARES)]
    state = np.zeros((-(-sum(sizes) // DIMENSIONS), DIMENSIONS), np.float32)
    network = _network(state.ravel())
    network.embeddings[:] = random.normal(0, 0.1, network.embeddings.shape)
    for bank in network.filters:
        bank[:] = random.normal(0, (len(bank) * DIMENSIONS) ** -0.5, bank.shape)
    network.last[:] = random.normal(0, 0.3, network.last.shape)
    state.ravel()[sizes[0]:] = 1e-3
    return state, sizes[0]


def train(state: np.ndarray, squares_from: int, texts: pa.Array, toxic: np.ndarray, random: np.random.Generator) -> None:
    """Improve the weights in ``state`` by gradient descent with falling steps.

    A random share of a text's words is left out each time, so that the network
    learns all telling words and not only the most telling one.
    """
    words, first = embedded_parts(texts)
    flat = state.reshape(-1)
    network = _network(flat)
    dense = _arrays(flat, SHAPES)[1:]
    squares_of_rows, *squares = _arrays(flat[squares_from:], SQUARES)
    for _ in range(PASSES):
        order = random.permutation(len(toxic))
        for start in range(0, len(order), BATCH):
            rows = order[start:start + BATCH]
            kept = [np.arange(first[r], first[r + 1]) for r in rows]
            kept = [at[random.random(len(at)) >= DROPPED * random.random()] for at in kept]
            gradients, parts, by_part = _gradients(
                network, words[np.concatenate(kept)], np.cumsum([0, *map(len, kept)]), toxic[rows])
            for weights, gradient, square in zip(dense, gradients, squares):
                square += gradient**2
                weights -= RATE * gradient / np.sqrt(square)
            squares_of_rows[parts] += (by_part**2).mean(axis=1)
            network.embeddings[parts] -= RATE * by_part / np.sqrt(squares_of_rows[parts])[:, None]


def _gradients(network: Network, words: np.ndarray, first: np.ndarray,
               toxic: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Gradients of the log loss: of the dense weights, and of the embeddings that count.

    Only the words at each filter's strongest answer count.
    """
    shape = (len(WIDTHS), len(toxic), FILTERS)
    strongest, peaks, each = np.full(shape, -np.inf, np.float32), np.zeros(shape, np.int64), np.arange(FILTERS)
    for spans in _read(network, words, first):
        for text, low, begin, rows in zip(*spans[:4]):
            for k, z in enumerate(spans[4]):
                at = z[begin:begin + rows].argmax(axis=0)
                answer = z[begin + at, each]
                better = answer > strongest[k, text]
                strongest[k, text, better], peaks[k, text, better] = answer[better], low + at[better]
    strongest += network.biases[:, None]
    error = (_score_of(_logits(network, strongest)) - toxic).astype(np.float32)
    back = (strongest > 0) * error[:, None] * network.last[:, None, :]
    by_filter, parts, by_word = [], [], []
    words = words if len(words) else np.zeros((1, 1 + len(STEMS)), np.int64)
    for k, bank in enumerate(network.filters):
        by_filter.append(np.zeros_like(bank))
        for j in range(len(bank)):
            weight = np.where(peaks[k] + j < first[1:, None], back[k], 0)
            reached = words[np.minimum(peaks[k] + j, len(words) - 1)]
            by_filter[k][j] = np.einsum("tfd,tf->df", network.embeddings[reached].sum(axis=2), weight)
            text, which = np.nonzero(weight)
            parts.append(reached[text, which])
            by_word.append(weight[text, which][:, None] * bank[j].T[which])
    parts = np.concatenate(parts).ravel()
    order = np.argsort(parts.astype(np.uint16), kind="stable")
    begin = np.flatnonzero(np.diff(parts[order], prepend=-1))
    by_part = np.concatenate(by_word)[order // (1 + len(STEMS))]
    by_part, parts = np.add.reduceat(by_part, begin) if len(begin) else by_part, parts[order[begin]]
    last = np.einsum("wtf,t->wf", np.maximum(strongest, 0), error)
    return [*by_filter, back.sum(axis=1), last, error.sum(keepdims=True)], parts, by_part


def _changes(batches: Iterator[pa.RecordBatch], state: np.ndarray, squares_from: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``state`` that a partition's labelled texts change, in whole units."""
    own, random = state.copy(), np.random.default_rng(seed)
    for batch in batches:
        for piece in pieces(batch, "text"):
            train(own, squares_from, piece.column("text"), piece.column("toxic").to_numpy().astype(float), random)
    rows = np.flatnonzero((own != state).any(axis=1))
    values = np.rint(own[rows].astype(float) * UNIT).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, values.T)], ["row", *(f"w{i}" for i in range(DIMENSIONS))])


def _levels(batches: Iterator[pa.RecordBatch], network: Network) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            level = np.clip(np.rint(STEPS * _log_odds(network, piece.column("text"))), -LEVELS, LEVELS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array(level), piece.column("toxic")], ["lang", "level", "toxic"])


def calibrated(texts: dict[str, np.ndarray], toxic: dict[str, np.ndarray]) -> tuple[dict[str, float], float]:
    """The threshold with the best balance of precision and recall, for each language and for all, in log odds.

    Takes the number of texts, and of toxic ones, at every level for each language. A
    language's own texts count in full and those of all languages as
    ``CALIBRATION_PRIOR`` more, so rare languages stay near the common threshold.
    """
    all_texts, all_toxic = (sum(counts.values(), np.zeros(2 * LEVELS + 1)) for counts in (texts, toxic))
    if not all_toxic.any():
        return {}, 0.0

    def best(n: np.ndarray, hits: np.ndarray) -> float:
        flagged, caught = np.cumsum(n[::-1])[::-1], np.cumsum(hits[::-1])[::-1]
        balance = 2 * caught / (flagged + hits.sum())
        return float(np.flatnonzero(balance >= balance.max() - 1e-12).mean() - LEVELS - 0.5) / STEPS

    prior = CALIBRATION_PRIOR / all_texts.sum()
    return ({lang: best(texts[lang] + prior * all_texts, toxic[lang] + prior * all_toxic) for lang in texts},
            best(all_texts, all_toxic))


def learned(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            lang_column: str = "lang", label_column: str = "toxic", seed: int = 3) -> Classifier:
    """Train a classifier on all labelled documents, and calibrate it on them.

    Scores are shifted so that one half is the best threshold for all languages
    together. Null labels and texts are left out. Without toxic texts the
    threshold is one half. The labelled texts are stored once below the shared
    checkpoint folder, as every round reads them.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    wanted = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).dropna()
    parts = max(1, -(-wanted.count() // TEXTS_A_PART))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang")).where("text is not null")
    known = (texts.join(wanted.hint("shuffle_hash"), "id").coalesce(parts)
             .sortWithinPartitions(F.xxhash64("id"), "id", "text", "toxic").select("text", "lang", "toxic").checkpoint(eager=True))
    state, squares_from = _untrained(seed)
    names = [f"w{i}" for i in range(DIMENSIONS)]
    for turn in range(ROUNDS):
        changed = known.select("text", "toxic").mapInArrow(
            lambda it, state=state, turn=turn: _changes(it, state, squares_from, seed + turn),
            "row long, " + ", ".join(f"{name} long" for name in names))
        means = changed.groupBy("row").agg(*((F.sum(name) / F.count(name) / UNIT).alias(name) for name in names)).toArrow()
        state = state.copy()
        state[means["row"].to_numpy()] = np.stack([means[name].to_numpy() for name in names], axis=1)
    network = _network(state.reshape(-1)[:squares_from])
    counted = known.mapInArrow(lambda it: _levels(it, network), "lang string, level int, toxic int").groupBy("lang", "level").agg(
        F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).collect()
    at_level = {kind: {row["lang"]: np.zeros(2 * LEVELS + 1) for row in counted} for kind in ("texts", "toxic")}
    for row in counted:
        for kind, counts in at_level.items():
            counts[row["lang"]][row["level"] + LEVELS] = row[kind]
    thresholds, common = calibrated(**at_level)
    network.shift[0] -= common  # the common threshold becomes one half
    return Classifier(network, {lang: float(_score_of(np.array(t - common))) for lang, t in thresholds.items()}, 0.5)


def _score(batches: Iterator[pa.RecordBatch], classifier: Classifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            scores = scored(classifier.network, piece.column("text"))
            limits = np.array([classifier.thresholds.get(lang or "", classifier.threshold)
                               for lang in piece.column("lang").to_pylist()])
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(scores), pa.array(scores >= limits)],
                                             ["id", "score", "flagged"])


def toxicity(docs: DataFrame, classifier: Classifier, id_column: str = "doc_id", text_column: str = "text",
             lang_column: str = "lang") -> DataFrame:
    """Score every document from its whole text.

    Returns one row per input row: ``id_column``, ``score`` from 0 to 1, and
    ``flagged``, whether the score reaches the threshold of the document's
    language. A null, empty or blank text scores as a text without words, an
    unknown or null language takes the common threshold, repeated rows score
    alike, an empty table gives an empty result, other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.col(lang_column).cast("string").alias("lang"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        lambda it: _score(it, classifier), f"id {kind}, score double, flagged boolean").withColumnRenamed("id", id_column)
