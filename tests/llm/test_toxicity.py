"""The text classifier on made-up insults, and on odd rows."""

import os
import random
import sys

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, os.path.dirname(__file__))
from odd_rows import SCHEMA, odd_documents, prose

from vitrina.llm import toxicity as tx

INSULTS = ["grumbol", "snarvik", "plodder"]  # made up for the test


@pytest.fixture(scope="module")
def labelled():
    r = random.Random(5)
    rows = []
    for i in range(600):
        words, toxic = prose(r.randrange(20, 120), i).split(), i % 4 == 0
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = r.choice(INSULTS) + r.choice(["", "s", "ed", "ing"])
        rows.append((i, " ".join(words), "en" if i % 3 else "de", int(toxic)))
    return rows


@pytest.fixture(scope="module")
def classifier(spark, labelled):
    rows = spark.createDataFrame(labelled[:500], "doc_id bigint, text string, lang string, toxic int")
    return tx.learned(rows.drop("toxic"), rows.select("doc_id", "toxic"))


def test_held_out_texts(classifier, labelled):
    scores = tx.scored(classifier.network, pa.array([row[1] for row in labelled[500:]]))
    toxic = np.array([row[3] for row in labelled[500:]], bool)
    assert (scores[toxic] >= 0.5).mean() >= 0.9 and (scores[~toxic] < 0.5).mean() >= 0.95


def test_learns_from_all_labelled_texts_in_parts(spark, labelled, monkeypatch):
    monkeypatch.setattr(tx, "TEXTS_A_PART", 100)
    rows = [(i, f"{text} " * (60_000 // len(text)), lang, toxic) for i, text, lang, toxic in labelled[:300]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    known = tx.learned(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    insulting, quiet = (tx.scored(known.network, pa.array([f"{prose(60, i)} {end}" for i in range(20)]))
                        for end in ("grumbol snarviks plodder", ""))
    assert insulting.min() > quiet.max()


def test_unseen_endings_and_places(classifier):
    quiet = prose(400, 1)
    insults = "GRUMBOLISH snarvikly, plodderist"
    scores = tx.scored(classifier.network, pa.array([quiet, f"{quiet} {insults}", f"{insults}. {quiet}"]))
    assert scores[0] < 0.5 < min(scores[1:])


def test_long_texts_score_like_their_parts(classifier, monkeypatch):
    texts = pa.array([prose(500, 1), "", prose(77, 2) + " snarvik", None, prose(3, 3), prose(900, 4)])
    whole = tx.scored(classifier.network, texts)
    monkeypatch.setattr(tx, "_SPAN", 10)
    monkeypatch.setattr(tx, "_WORDS_AT_ONCE", 25)
    assert np.allclose(whole, tx.scored(classifier.network, texts), atol=1e-5)


def test_odd_rows_and_empty_tables(spark, classifier):
    docs = odd_documents(spark)
    rows = tx.toxicity(docs, classifier).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    empty = spark.createDataFrame([], SCHEMA)
    assert tx.toxicity(empty, classifier).count() == 0
    labels = spark.createDataFrame([(5, None), (6, 1), (None, 0)], "doc_id bigint, toxic int")
    for table in (empty, docs):
        known = tx.learned(table, labels)
        assert np.isfinite([r["score"] for r in tx.toxicity(docs, known).collect()]).all()
