"""Quality counts, repeated line runs, licences and benchmark matches."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np

from vitrina.llm import decontamination as dc
from vitrina.llm import licences
from vitrina.llm.licences import LICENCES, known_licences, licence_matches
from vitrina.llm.line_runs import without_repeated_runs
from vitrina.llm.quality_rules import quality, thresholds

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(r, n, vocabulary=3000):
    return " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string")


def counted(text):
    w = WORD.findall(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    again = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_counts(spark):
    r = random.Random(2)
    texts = ["".join(r.choices(["a", "b", "é", "漢", " ", " ", "\n", "#", "|", " ", "\r"], k=r.randrange(200)))
             for _ in range(200)]
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    rows = {x["doc_id"]: tuple(x[n] for n in names) for x in quality(table(spark, texts)).collect()}
    assert rows == {i: counted(t) for i, t in enumerate(texts)}


def test_quality_thresholds_follow_the_group(spark):
    r = random.Random(3)
    clean = [prose(r, 100) for _ in range(300)]
    junk = [" ".join(w + "%%%" for w in prose(r, 100).split()) for _ in range(20)]
    kept = {x["doc_id"]: x["kept"] for x in quality(table(spark, clean + junk)).collect()}
    assert [kept[i] for i in range(320)] == [True] * 300 + [False] * 20


def test_quality_limits_follow_sources_of_any_size(spark):
    # A source of code has symbols in every word; in a source of prose that is junk.
    r = random.Random(9)
    code = [" ".join(w + "%%" for w in prose(r, 100).split()) for _ in range(703)]
    sources = [("large", c) for c in code[:700]] + [("prose", prose(r, 100)) for _ in range(900)] + [("prose", c) for c in code[700:]]
    rows = [(i, text, "en", source) for i, (source, text) in enumerate(sources)]
    kept = {x["doc_id"]: x["kept"] for x in quality(spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert all(kept[i] for i in range(1600)) and not any(kept[i] for i in range(1600, 1603))


def test_quality_limits_change_little_with_one_document(spark):
    def limits(n):
        r = random.Random(10)
        rows = [(i, prose(r, 100), "en", "small") for i in range(n)]
        rows += [(1000 + i, " ".join(w + "%" * (i % 3) for w in prose(r, 100).split()), "en", "other") for i in range(600)]
        kinds = "doc_id bigint, text string, lang string, source string"
        measured = quality(spark.createDataFrame(rows, kinds)).join(spark.createDataFrame(rows, kinds).drop("text"), "doc_id")
        return {x["for_source"]: x["most_symbols_per_word"] for x in thresholds(measured).collect()}["small"]

    sizes = [limits(n) for n in (99, 100, 499, 500, 501)]
    assert abs(sizes[0] - sizes[1]) < 0.05 and max(sizes[2:]) - min(sizes[2:]) < 0.02 and sizes[0] > sizes[2]


def without_later_runs(texts, min_words):
    """Every run of lines with enough words that occurred before, found by trying all runs."""
    places = defaultdict(list)
    for d, text in enumerate(texts):
        lines = [(i, line, len(WORD.findall(line))) for i, line in enumerate(text.split("\n")) if WORD.search(line)]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(x[2] for x in lines[a:b + 1]) >= min_words:
                    places[tuple(x[1] for x in lines[a:b + 1])].append((d, lines[a][0], lines[b][0]))
    gone = {(d, i) for found in places.values() for d, a, b in found[1:] for i in range(a, b + 1)}
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)]


def test_line_runs_match_all_runs(spark):
    r = random.Random(4)
    pool = [prose(r, r.randrange(1, 7)) for _ in range(12)] + ["", " "]
    texts = ["\n".join(r.choice(pool) for _ in range(r.randrange(25))) for _ in range(40)]
    rows = {x["doc_id"]: x["text"] for x in without_repeated_runs(table(spark, texts), min_words=11).collect()}
    assert [rows[i] for i in range(len(texts))] == without_later_runs(texts, 11)


def test_no_later_copy_of_a_passage_is_left(spark):
    # Texts of few distinct passages, cut anywhere, against a search of all windows of 47 words.
    r = random.Random(12)
    passages = [prose(r, r.randrange(60, 120), 10**6).replace(" ", "\n", r.randrange(3)) for _ in range(12)] + ["x " * 70, "漢。字 " * 60]
    texts = [" ".join([prose(r, 9, 10**6), *r.choices(passages, k=r.randrange(3)), prose(r, 9, 10**6)]) for _ in range(60)]
    rows = {x["doc_id"]: x["text"] for x in without_repeated_runs(table(spark, texts)).collect()}

    def windows(some):
        return [tuple(w[i:i + 47]) for w in map(WORD.findall, some) for i in range(len(w) - 46)]

    left = windows(rows[i] for i in range(len(texts)))
    assert len(windows(texts)) > len(set(windows(texts))) and len(left) == len(set(left))
    for i, text in enumerate(texts):  # what occurs once stays
        assert rows[i].split()[:9] == text.split()[:9] and rows[i].split()[-9:] == text.split()[-9:]
    words = {w for text in texts for w in text.split()}
    assert words == {w for text in rows.values() for w in text.split()}


def test_fingerprint_index_finds_all_within_the_radius():
    r = random.Random(5)
    bench = dc._Benchmark([{"id": i, "text": prose(r, 30)} for i in range(60)])
    marks = bench.marks.copy()
    for i in range(len(marks)):
        for bit in r.sample(range(dc.BITS), i % 20 * 4):
            marks[i, bit // 64] ^= np.uint64(1) << np.uint64(bit % 64)
    window, item = bench.near(marks, 26)
    near = np.bitwise_count(marks[:, None] ^ bench.marks[None, :]).sum(axis=2) <= dc.RADIUS
    assert set(zip(window.tolist(), item.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_fingerprints_of_similar_items_are_within_the_radius():
    r = random.Random(8)
    items = [prose(r, 50, 10**6).split() for _ in range(3000)]
    changed = [[*x[:25], "other", *x[26:]] for x in items]  # similarity 0.80
    one, two = (dc._Benchmark([{"id": i, "text": " ".join(x)} for i, x in enumerate(t)]).marks for t in (items, changed))
    assert np.bitwise_count(one ^ two).reshape(len(items), -1).sum(axis=1).max() <= dc.RADIUS


def test_benchmark_items_are_found_despite_edits(spark):
    r = random.Random(6)
    items = [prose(r, n) for n in (12, 20, 33, 50, 50)]
    changed = items[3].split()
    changed[1] = "other"  # four of 46 shingles at most
    texts = [prose(r, 90), prose(r, 40) + " " + items[0].upper().replace(" ", ",\n") + " " + prose(r, 9), items[1],
             prose(r, 200) + " " + " ".join(changed), " ".join(items[4].split()[:30]), items[2] + ". " + items[2]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = dc.benchmark_matches(table(spark, texts), bench).collect()
    assert {(x["doc_id"], x["item_id"]) for x in rows} == {(1, 0), (2, 1), (3, 3), (5, 2)}
    assert {x["first_word"] for x in rows if x["doc_id"] == 1} == {40}


def test_short_items_and_items_without_spaces(spark):
    r = random.Random(11)
    items = ["Zyxwvut", "one rare quartet here", "今日は天気がいいので散歩に行きましょう", "วันนี้อากาศดีมาก", "漢字", None, "...", ""]
    texts = [prose(r, 40) + " (zyxwvut!) " + prose(r, 9), "one rare\nquartet, here", "前の文。今日は天気がいいので散歩に行きましょう。次の文", "ก่อน วันนี้อากาศดีมาก",
             "漢 字 and 漢字", "one rare quartet there", "今日は", prose(r, 60), "Zyxwvuts", ""]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = dc.benchmark_matches(table(spark, texts), bench).collect()
    assert {(x["doc_id"], x["item_id"]) for x in rows} == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4)}
    assert next(x["first_word"] for x in rows if not x["doc_id"]) == 40


def test_licences_in_other_spelling(spark):
    mit = LICENCES[0][1]
    texts = [
        "Copyright (c) 2020 Someone\nAll rights reserved.\n\n" + mit.upper().replace("SUBLICENSE", "SUBLICENCE").replace("\n", " "),
        mit + " And more.", "text\n  released under the mit licence\nmore text", "Released under the", "copyright", "©\n(c) 2001"]
    rows = licence_matches(table(spark, texts), known_licences(spark)).collect()
    assert {(x["doc_id"], x["line"], x["licence"]) for x in rows} == {(0, None, "MIT"), (2, 1, "MIT")}


def test_a_passage_pasted_into_lines_is_found(spark):
    # Made-up sentences; the passage stands in the middle of a line of each text.
    passage = " ".join(f"{'Word' * (i + 1)} {' '.join(f'w{i}x{j}' for j in range(8))}." for i in range(6))
    texts = [f"Start {i} of this text {passage} end {i} of it.\nLast line {i}" for i in range(3)]
    left = {x["doc_id"]: x["text"] for x in without_repeated_runs(table(spark, texts)).collect()}
    assert left[0] == texts[0]
    for i in (1, 2):
        before, after = f"Start {i} of this text ", f" end {i} of it.\nLast line {i}"
        assert left[i].startswith(before) and left[i].endswith(after)
        # At most the first sentence stays, which is no line of its own.
        assert (passage.split(".")[0] + ".").startswith(left[i][len(before):-len(after)])


def test_a_passage_without_whole_sentences_is_found(spark):
    r = random.Random(7)
    passages = [prose(r, 50, 10**6) for _ in range(40)]
    texts = [f"{prose(r, 30, 10**6)} {p} {prose(r, 30, 10**6)}" for _ in range(2) for p in passages]
    rows = {x["doc_id"]: x for x in without_repeated_runs(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        left, words = rows[i]["text"].split(), text.split()
        if i < len(passages):
            assert rows[i]["text"] == text and rows[i]["removed_lines"] == 0
        else:
            assert left[:30] == words[:30] and left[-30:] == words[-30:]
            assert len(left) <= 110 - 24 and rows[i]["removed_lines"] == 1


def test_full_texts_of_common_licences(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    names = sorted(os.listdir(folder))
    texts = []
    for name in names:
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts.append("Copyright (c) 2020 Someone\n\n" + file.read().replace("https://", "http://").upper())
    rows = licence_matches(table(spark, texts), known_licences(spark)).where("line is null").collect()
    assert sorted((x["doc_id"], x["licence"]) for x in rows) == [(i, n.removesuffix(".txt")) for i, n in enumerate(names)]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0",
            "Unlicense"} <= {x["licence"] for x in rows}
