"""Packing, resharding, page texts, secrets and revisits."""

import os
import random
import zlib
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrina.llm import resharding
from vitrina.llm.extraction import main_text
from vitrina.llm.jobs import special_tokens, token_ranks
from vitrina.llm.packing import pack
from vitrina.llm.revisits import canonical_url, resolve_revisits
from vitrina.llm.secrets import candidates, secrets, trained_filter


def test_packing_round_trip(spark):
    r = random.Random(1)
    texts = [None, "", "don't stop\n\n  now", "é漢字   x", "a" * 3000] + [
        " ".join(r.choice(["the", "Wort,", "12,5", "naïve", "\n", "<b>"]) for _ in range(r.randrange(5000))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    rows = pack(docs, token_ranks(), special_tokens=special_tokens()).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and (own.doc_tokens == len(ids)).all()
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert rows.length.sum() > 0.97 * 2048 * rows.sequence_id.nunique()


def test_flow_moves_only_what_exceeds_capacity():
    r = random.Random(2)
    for _ in range(50):
        old = [r.randrange(1000) for _ in range(r.randrange(1, 9))]
        n = r.randrange(1, 9)
        room = [sum(old) // n + (i < sum(old) % n) for i in range(n)]
        plan = resharding.transfers(old, room)
        for i, size in enumerate(old):
            parts = sorted((t.low, t.high) for t in plan if t.old == i)
            assert [p[0] for p in parts] == [0, *(p[1] for p in parts)][:len(parts)] and sum(b - a for a, b in parts) == size
        assert [sum(t.high - t.low for t in plan if t.shard == s) for s in range(n)] == room
        stays = sum(min(a, b) for a, b in zip(old, room))
        assert sum(t.high - t.low for t in plan if t.old != t.shard) == sum(old) - stays


def test_resharding_keeps_every_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCK_BYTES", 20_000)
    r = random.Random(3)
    rows = [(i, "é" * r.randrange(300) if i % 9 else None, "x") for i in range(900)]
    spark.createDataFrame(rows, "doc_id bigint, text string, size string").repartition(3).write.parquet(f"{tmp_path}/t")
    found = resharding.reshard(spark, f"{tmp_path}/t", 7, target=f"{tmp_path}/new").toPandas()
    assert sorted(zip(found.doc_id, found.text.map(lambda t: zlib.crc32((t or "-").encode())))) == [
        (i, zlib.crc32((t or "-").encode())) for i, t, _ in rows]
    sizes = found.text.map(lambda t: 16 + len((t or "").encode())).groupby(found._shard).sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 600
    for _, slots in found.groupby("_shard")._slot:
        assert sorted(slots) == list(range(len(slots)))


# Pages made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>if(a<b)"</p>"</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News and more</a></ul></nav>
<div class="cookie-notice">We use cookies to give you the best possible visit to this site.</div>
<article><header><h1>A &amp; B&nbsp; title</h1></header><p>First <b>bold</b> para<wbr>graph, with a <a href='x>y'>link</a>
and&#32;more.<p>Short.<ul><li>point one</li><li>point two</li></ul><form><label>Mail</label><input></form>
<aside>Read this too</aside></article><div id="comments"><p>I think that this is all wrong and want to say so.</p></div>
<!-- <p>hidden</p> --><footer>&copy; Site</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == "A & B title\nFirst bold paragraph, with a link and more.\nShort.\npoint one\npoint two"
    assert main_text(None) == main_text("") == main_text("<!-- open") == main_text("<script>x") == ""


def worded(n, word):
    return " ".join(f"{word}{i}" for i in range(n))


ARTICLE = "".join(f"<p>{worded(60, f'a{k}_')}</p>" for k in range(4))


@pytest.mark.parametrize("tail", [
    "<div class='comments'><div>", "<footer><p>", "<aside><p>", "<div class='cookie-notice'><p>", "<div class='ad'><p>", "<form><p>",
    "<section id=relatedPosts><p>"])
@pytest.mark.parametrize("page", ["{}", "<article>{}</article>", "<main>{}</main>", "<div class='content'>{}</div>"])
def test_long_blocks_after_an_article_are_left_out(page, tail):
    found = main_text(f"<html><body><nav><a href=x>Home</a></nav>{page.format(ARTICLE)}{tail}{worded(78, 'tail')}</body></html>")
    assert found.split() == worded(60, "a0_").split() + worded(60, "a1_").split() + worded(60, "a2_").split() + worded(60, "a3_").split()


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">', '<div class="nav-open">', '<form id="page">', '<div class="social-media">', "<div class='ads-free x'>"])
@pytest.mark.parametrize("page", ["{}", "<article>{}</article>", "<main>{}</main>"])
def test_wrappers_around_the_whole_page_hide_nothing(page, wrapper):
    assert len(main_text(f"<html><body>{wrapper}{page.format(ARTICLE)}</body></html>").split()) == 240


def test_main_text_without_telling_containers():
    r = random.Random(4)
    right = total = 0
    for _ in range(100):
        def text(low, high):
            return " ".join(r.choices(["some", "plain", "words", "here"], k=r.randrange(low, high)))

        menu = "".join(f"<div><a href='/'>{text(1, 4)}</a></div>" for _ in range(r.randrange(3, 9)))
        paragraphs = [text(25, 90) for _ in range(r.randrange(2, 7))]
        found = main_text(menu + "".join(f"<div>{p}</div>" for p in paragraphs) + menu).split("\n")
        right += len(set(found) & set(paragraphs)) + (len(found) == len(paragraphs))
        total += len(set(paragraphs)) + 1
    assert right > 0.95 * total


def made_up_findings(r, n):
    """Credentials and look-alikes, made up for the test."""
    def some(k, letters="0123456789abcdef"):
        return "".join(r.choices(letters, k=k))

    for i in range(n):
        secret = i % 2 == 0
        value = (f'{r.choice(["token", "secret_key"])} = "{some(40)}"' if secret
                 else r.choice([f"commit {some(40)}", f"file main_page_example_{some(2)}", f"md5 {some(32)}"]))
        yield f"some words {value} and others", r.choice(["src/a", "lib/b"]), secret


def test_secrets_on_held_out_findings(spark):
    r = random.Random(5)
    schema = "text string, path string, is_secret boolean"
    model = trained_filter(spark.createDataFrame(list(made_up_findings(r, 400)), schema))
    fresh = list(enumerate(made_up_findings(r, 300)))
    docs = spark.createDataFrame([(i, t, p) for i, (t, p, _) in fresh], "doc_id bigint, text string, source string")
    found = {x["doc_id"] for x in secrets(docs, model).collect()}
    assert sum((i in found) == s for i, (_, _, s) in fresh) >= 0.95 * len(fresh)


def test_short_passwords_are_candidates(spark):
    # Credentials made up for the test.
    values = ["Xk29fpQw71", "hunter", "p.a$s@W0rd!", "correct horse", "äöü-Key-123"]
    texts = [f'é password = "{v}" and more' for v in values] + ["db_pwd: s3cr!t.x, next", "no password here"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    rows = {x["doc_id"]: x for x in candidates(docs, "doc_id", "text", "source").collect()}
    assert {i: x["value"] for i, x in rows.items()} == dict(enumerate([*values, "s3cr!t.x"]))
    assert all(texts[i][x["start"]:].startswith(x["value"]) for i, x in rows.items())


CAPTURES = ("record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>, "
            "payload_digest string")


def test_long_values_are_candidates_as_a_whole(spark):
    r = random.Random(12)
    long = "".join(r.choices("abcXYZ019!%", k=260))  # made up for the test
    docs = spark.createDataFrame([(1, f'password = "{long}"', "a"), (2, f"secret: {long} next", "a")], "doc_id bigint, text string, source string")
    assert [x["value"] for x in candidates(docs, "doc_id", "text", "source").collect()] == [long, long]


def test_revisits_match_a_search_through_all_captures(spark):
    r = random.Random(6)
    start = datetime(2024, 1, 1)
    rows = [(i, f"http://{'www.' * (i % 2)}site.org/{0 if r.random() < 0.5 else r.randrange(9)}{'#x' * (i % 3)}",
             start + timedelta(minutes=r.randrange(300)), r.choice([200, 304, 304, 500]),
             {"ETag": f"e{r.randrange(2)}", "Date": str(i), "Content-Type": str(i)}, None) for i in range(500)]
    rows += [(900, None, start, 304, None, None), (901, "http://site.org/0", None, 304, {}, None)]
    found = {x["record_id"]: x for x in resolve_revisits(spark.createDataFrame(rows, CAPTURES).repartition(7)).collect()}
    assert set(found) == {x[0] for x in rows if x[3] == 304}
    for i, url, at, status, headers, _ in rows[:500]:
        if status == 304:
            page = url.replace("www.", "").split("#")[0]
            earlier = [x for x in rows[:500] if x[3] == 200 and x[1].replace("www.", "").split("#")[0] == page and x[2] <= at]
            base = max(earlier, key=lambda x: (x[2], x[0]), default=None)
            outcome = "unknown" if not base else "resolved" if base[4]["ETag"] == headers["ETag"] else "changed"
            assert found[i]["outcome"] == outcome
            if outcome == "resolved":
                assert found[i]["refers_to"] == base[0]
                assert found[i]["headers"] == {"etag": headers["ETag"], "date": str(i), "content-type": str(base[0])}
    assert found[900]["outcome"] == found[901]["outcome"] == "unknown"


def test_canonical_url(spark):
    urls = ["HTTP://WWW.Site.org:80/a/?b=2&utm_source=x&a=1#top", "https://site.org/a?a=1&b=2", "site.org/a/?a=1&b=2&"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert {x[0] for x in rows} == {"site.org/a?a=1&b=2"}
