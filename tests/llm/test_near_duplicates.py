"""Near duplicates against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrina.llm import near_duplicates as nd
from vitrina.llm.components import components
from vitrina.llm.words import shingles, words


def shingle_set(text, size):
    w = text.split()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def reachable(n, links):
    first = list(range(n))
    for _ in range(n):
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    return first


def edited_copies(seed, copies=25):
    """A text and copies with more and more words replaced."""
    r = random.Random(seed)
    base = [f"w{r.randrange(500)}" for _ in range(120)]
    for k in range(copies):
        text = list(base)
        for _ in range(k // 3):
            text[r.randrange(len(text))] = f"x{r.randrange(500)}"
        yield " ".join(text)


@given(st.lists(st.text(alphabet="ab AB\n\té", max_size=40), max_size=8), st.integers(1, 5))
@settings(deadline=None, max_examples=80)
def test_shingles_equal_exactly_where_words_do(texts, size):
    hashes, first = shingles(words(pa.array(texts, pa.string()), fold_case=True), size)
    by_hash = [set(hashes[a:b].tolist()) for a, b in zip(first, first[1:])]
    sets = [shingle_set(t.replace("A", "a").replace("B", "b"), size) for t in texts]
    assert [len(h) for h in by_hash] == [len(s) for s in sets]
    for a, b in combinations(range(len(texts)), 2):
        assert len(by_hash[a] & by_hash[b]) == len(sets[a] & sets[b])


def test_estimate_and_merge():
    r = np.random.default_rng(3)
    pool = r.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[1000:]  # a third in common
    one, two, union = (nd.set_sketch(s, np.array([0]))[0] for s in (a, b, pool))
    assert (nd.merged(one, two) == union).all()
    assert abs(nd.estimated_similarity(one, 2000, two[None], np.array([2000]))[0] - 1 / 3) < 0.12


def test_groups_match_all_pairs(spark, monkeypatch):
    texts = [t for seed in range(4) for t in edited_copies(seed)]
    sets = [shingle_set(t, 4) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = reachable(len(texts), links)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    for block in (2048, 4):  # whole groups, and groups cut into blocks
        monkeypatch.setattr(nd, "BLOCK_NODES", block)
        rows = nd.near_duplicates(docs, shingle=4).collect()
        assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(expected))


def test_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
