"""The conversation tree on small made-up conversations."""

import hashlib
import random
from collections import defaultdict

from vitrina.llm.conversation_trie import Sequence, conversation_trie, counted_twice, radix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, key string, path string, depth string"


def members(rows, extra=()):
    turns = defaultdict(list, {c: [] for c in extra})
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        turns[c].append((role or "", text or ""))
    found = defaultdict(list)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            found[tuple(turns[c][:d])].append((c, d == len(turns[c])))
    return found


def test_equals_plain_count(spark):
    r = random.Random(3)
    rows = [(c, t, r.choice(["user", None]), r.choice(["a", "bb", None, "é"]), "x", None, "y")
            for c in range(150) for t in range(r.randrange(1, 6))]
    rows += [(500, None, "user", "first", "x", "x", "x"), (500, 0, "user", "second", "x", "x", "x")]
    expected = {}
    for path, who in members(rows, [900, 901]).items():
        ends = ",".join(str(c) for c, last in who if last)
        expected[(who[0][0], len(path), len(who), hashlib.sha256(ends.encode()).hexdigest())] = path
    ids = spark.createDataFrame([(900,), (901,), (900,)], "conv_id bigint")
    table = spark.createDataFrame(rows + [(None, 0, "user", "nobody's", "x", "x", "x")], SCHEMA)
    found = conversation_trie(table, ids, in_tree=4).collect()
    assert len(found) == len(expected)
    assert {(x["conv_id"], x["depth"], x["n_convs"], x["ends_sha256"]) for x in found} == set(expected)
    assert next(x["n_leaves"] for x in found if not x["depth"]) == sum(not x["n_children"] for x in found)


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_node_layouts_find_every_child():
    paths = [bytes([b, c]) * 8 for b in range(256) for c in (1, 200)]
    root = radix_tree([Sequence(p, [1], 1, i, "") for i, p in enumerate(paths)])
    for path in paths:
        node, at = root, 0
        while at + len(node.skipped) < len(path):
            at += len(node.skipped)
            node, at = node.child(path[at]), at + 1
        assert node.sequence.path == path


def test_neighbouring_trees_share_whole_turns_only():
    a, b, c = b"a" * 16, b"b" * 16, b"a" * 15 + b"c"
    assert [row[2:] for row in counted_twice(a + b, a + c, [5, 7])] == [
        [0, None, 0, -1, 0, 5, None], [1, None, 0, 0, 0, 5, None]]
    assert [row[6] for row in counted_twice(a, a + b, [5, 7])] == [-1, -1]
