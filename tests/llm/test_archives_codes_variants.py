"""Web archives, vector codes and spelling variants against plain Python versions."""

import collections
import glob
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelens.llm import queries, spelling_variants, web_archives
from farelens.llm.vector_codes import CoarseCells, vector_codes

PAGES = "page_id long, url string, html string, type string, at string"


def payload_facts(rows):
    """What reading back an archive of ``(page_id, html)`` rows has to say of each."""
    texts = {i: (html or "").encode() for i, html in rows}
    first = {}
    for i, text in sorted(texts.items()):
        first.setdefault(text, i)
    out = set()
    for i, text in texts.items():
        again = len(text) >= 100 and first[text] != i
        out.add((i, len(text), hashlib.sha256(text).hexdigest(), "revisit" if again else "response", first[text] if again else None))
    return out


@pytest.fixture
def tiny_splits(spark, monkeypatch):
    """Read archives in splits and stretches of a few thousand bytes."""
    monkeypatch.setattr(web_archives, "STRETCH", 5000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_pages_that_quote_archives_come_back(spark, tmp_path, tiny_splits):
    # Invented pages: two quote whole records, one quotes the start of one, over and over.
    quoted = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")
    pages = [(1, "http://a/WARC/1.0 x\r\ny", "<p>é" * 60, "t", "x"), (2, None, None, None, None), (3, "u", "", "t", "x"),
             (4, "u", quoted * 9, "t", "x"), (5, "u", "before\n" + quoted + "after" * 500, "t", "x"),
             (6, "u", "\nWARC/1.1\r\nContent-Length: 100000\r\n\r\n" * 80, "t", "x"), (7, "u", "<p>é" * 60, "t", "x"),
             (0, "u", "<p>é" * 60, "t", "x"), (8, "u", "short", "t", "x"), (9, "u", "short", "t", "x"), (-5, "u", "\r\n\r\n", "t", "x")]
    pages += [(i, "u", f"page {i} " * (i % 50), "t", "x") for i in range(10, 120)]
    web_archives.write_archives(spark.createDataFrame(pages, PAGES).coalesce(2), str(tmp_path / "w"))
    got = web_archives.archived_pages(spark, str(tmp_path / "w")).collect()
    assert len(got) == len(pages) and {tuple(r)[:1] + tuple(r)[2:] for r in got} == payload_facts([(p[0], p[2]) for p in pages])
    assert {r.url for r in got if r.page_id == 1} == {"http://a/WARC/1.0%20x%0D%0Ay"}
    payloads = {r.record_id: r.payload for r in web_archives.read_archives(spark, str(tmp_path / "w")).collect()}
    assert payloads["<urn:page:4>"] == (quoted * 9).encode() and payloads["<urn:page:5>"] == pages[4][2].encode()


def test_an_archive_can_be_read_record_by_record(spark, tmp_path):
    web_archives.write_archives(spark.createDataFrame([(i, "u", "é" * i, "t", "x") for i in range(30)], PAGES).coalesce(1), str(tmp_path / "w"))
    data = b"".join(open(f, "rb").read() for f in glob.glob(str(tmp_path / "w/part-*")))
    seen = 0
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
        data, seen = rest[length + 4:], seen + 1
    assert seen == 30


def test_foreign_archives_with_binary_payloads(spark, tmp_path, tiny_splits):
    payload = bytes(range(256)) * 20 + b"\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc" + b"\xff\xfe"
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: image/png\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)
    (tmp_path / "a.warc").write_bytes(record * 3)
    rows = web_archives.read_archives(spark, str(tmp_path)).collect()
    assert [r.at for r in sorted(rows)] == [0, len(record), 2 * len(record)]
    assert all(bytes(r.payload) == payload and r.type == "resource" and r.record_id is None for r in rows)
    (tmp_path / "a.warc").write_bytes((record * 3)[:-50])
    with pytest.raises(ValueError, match="damaged"):
        web_archives.read_archives(spark, str(tmp_path))


def test_no_pages_give_no_records(spark, tmp_path):
    web_archives.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "w"))
    assert web_archives.archived_pages(spark, str(tmp_path / "w")).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_archives_of_the_sample_pages(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    got = queries.page_archives(spark, folder).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == payload_facts(rows)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(i, [int(np.floor(4096.0 * x)) for x in v], label) for i, v, label in rows
            if v and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([v for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = points[np.argsort([i for i, _, _ in kept])[:entries]].copy()

    def assign():
        far = ((points[:, None] - books[None]) ** 2).sum(3)
        return far.argmin(1), far.min(1).sum(1)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in range(len(books)):
                if (code[:, p] == e).any():
                    books[e, p] = points[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    code, error = assign()
    by_label = collections.Counter()
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    return {(i, bytes(c.astype(np.uint8)).hex(), int(e), by_label[label], digest) for (i, _, label), c, e in zip(kept, code, error)}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_codes_equal_comparing_every_entry(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = queries.compressed_vectors(spark, folder).collect()
    want = plain_codes([tuple(r) for r in rows])
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_codes_of_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=16) * 10.0 ** rng.integers(-3, 4)], i % 3 or None) for i in range(-50, 250)]
    rows += [(900 + i, rows[i][1], 7) for i in range(40)] + [(1000, None, 1), (1001, [], 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1)]
    kind = "vec_id long, embedding array<double>, label int, code string"
    got = vector_codes(spark.createDataFrame([(*r, "x") for r in rows], kind).repartition(5))
    assert {tuple(r) for r in got.collect()} == plain_codes(rows)
    assert {tuple(r) for r in vector_codes(spark.createDataFrame([(*r, "x") for r in rows[:5]], kind)).collect()} == plain_codes(rows[:5])
    assert vector_codes(spark.createDataFrame([], kind)).columns == got.columns
    with pytest.raises(Exception, match="need 16 components"):
        vector_codes(spark.createDataFrame([(*r, "x") for r in rows[:20]] + [(5000, [1.0] * 8, 1, "x")], kind)).collect()


def test_coarse_cells_keep_every_nearest_entry():
    rng = np.random.default_rng(1)
    for most in (3, 1 << 16):
        entries = rng.integers(-20, 20, (16, 3))
        cells = CoarseCells(entries, most=most)
        for _ in range(5):
            points = rng.integers(-60, 60, (400, 3))
            far = ((points[:, None] - entries[None]) ** 2).sum(2)
            code, best = cells.nearest(points)
            assert (code == far.argmin(1)).all() and (best == far.min(1)).all()


def plain_words(docs):
    counts = collections.Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def plain_variants(words):
    near, holes = collections.defaultdict(set), collections.defaultdict(set)
    for w in words:
        for i in range(len(w)):
            holes[w[:i], w[i + 1:]].add(w)
            if w[:i] + w[i + 1:] in words:
                near[w].add(w[:i] + w[i + 1:])
                near[w[:i] + w[i + 1:]].add(w)
    for same in holes.values():
        for w in same:
            near[w] |= same - {w}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    out = set()
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_forms_equal_comparing_every_word(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = queries.word_forms(spark, folder).collect()
    want = plain_variants(plain_words(docs))
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_forms_of_odd_words(spark):
    chain = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "bbbbbb": 191, "zzzzzzz": 5,
             "ÿÿÿÿÿ": 4, "ÿÿÿÿÀ": 8, "ÿÿÿÿÁ": 8, "abcde": 5, "bcdea": 50, "abced": 50}
    words = spark.createDataFrame([(w, n, "x") for w, n in chain.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling_variants.spelling_variants(words).collect()} == plain_variants(chain)
    assert spelling_variants.spelling_variants(words.filter("n < 0")).count() == 0


def test_signatures_are_not_broadcast(spark):
    # A few words have many times as many signatures, so the size of the one says nothing about the other.
    words = spark.range(9).select(F.concat(F.lit("abcde"), F.translate(F.col("id").cast("string"), "012345678", "abcdefghi")).alias("word"), "id") \
        .withColumnRenamed("id", "n")
    near = spelling_variants.near_words(words)
    assert near.count() == 9 * 8 and "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_runs_of_odd_texts(spark):
    # Invented texts: none, empty, digits only, one of several million letters.
    docs = [(1, None), (2, ""), (3, "123 _"), (4, "Éa×÷Ā b" * 3), (5, "Word " * 600_000), (5, "Word twice " * 9)]
    got = spelling_variants.noisy_runs(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string"))
    counts = {r.word: r.n for r in got.groupBy("word").agg(F.count("*").alias("n")).collect()}
    want = collections.Counter()
    for i, text in docs:
        for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            h = zlib.crc32(f"{i}:{run}".encode())
            want[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    assert counts == dict(want)
