"""Text operators on small made-up rows, compared with plain Python versions."""

import base64
import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from farelens.llm import byte_bpe, language_models, shared_passages
from farelens.llm.exact_dedup import exact_duplicates
from farelens.llm.language_models import cross_entropy_difference
from farelens.llm.line_dedup import drop_repeated_lines
from farelens.llm.near_duplicates import near_duplicates
from farelens.llm.nearest import scaled_vector, top_matches
from farelens.llm.packing import best_boundaries, pack
from farelens.llm.quality import quality_scores
from farelens.llm.shared_passages import drop_shared_passages
from farelens.llm.suffix_order import sorted_suffixes
from farelens.llm.toxicity import toxicity_scores
from farelens.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_lines int, component_id string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented word sequences with copies, near copies, shared lines and passages, and odd texts."""
    random.seed(5)

    def prose(n):
        return " ".join("".join(random.choice(["ka", "lo", "mi", "Ré", "su", "té"]) for _ in range(random.randint(1, 4))) for _ in range(n))

    line, passage = prose(12), prose(25)
    texts = [prose(random.randint(1, 120)) for _ in range(60)]
    for i in range(12):
        texts.append("\n".join([prose(9), ("  " + line.upper() + "\t" if i % 2 else line) if "é" not in line else line, prose(8), line]))
        texts.append(prose(7) + passage + prose(9))
    base = prose(200).split(" ")
    for i in range(10):
        edited = list(base)
        edited[random.randrange(200)] = "other"
        texts.append(" ".join(edited))
    texts += [texts[0], texts[0].replace("ka", "Ka"), texts[5], None, None, "", " \n\t ", "x", "ab " * 400, "é" * 300, "a" * 5000 + prose(3000)]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 - 20, t, None, "s", 1, "c") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_lines_held_by_many_documents_stay_in_the_last(docs, rows):
    strip = " \t\n\x0b\x0c\r"
    holders = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line).strip(strip), set()).add(i)
    got = by_id(drop_repeated_lines(docs))
    assert len(got) == len(rows) and sum(r.n_dropped for r in got.values()) > 10
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(k := lower(x).strip(strip)) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != i)]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_exact_copies(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(lower(text), []).append(i)
    got = by_id(exact_duplicates(docs))
    for i, text, *_ in rows:
        same = groups[lower(text)]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()


def test_near_copies(docs, rows):
    sets, group = {}, {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
        group[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = by_id(near_duplicates(docs, 4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def common_phrase_rows(n):
    """Made-up texts with one phrase in all of them and different text around it; every tenth repeats the one before."""
    around = [hashlib.sha256(str(i - (i % 10 == 9)).encode()).hexdigest() for i in range(n)]
    return [(i, x[:32] + " the phrase that every one of these texts holds " + x[32:], None, "s", 1, "c") for i, x in enumerate(around)]


def test_no_bucket_gets_all_text_around_a_common_phrase():
    rows, buckets = common_phrase_rows(30_000), 16
    table = pa.table({"doc_id": [i for i, *_ in rows], "text": [t for _, t, *_ in rows]})
    packs = pa.Table.from_batches(shared_passages._pack(table.to_batches()))
    asked = pa.Table.from_batches(shared_passages._report_anchors(50, buckets)(packs.to_batches()))
    shared = [shared_passages._find_shared(asked.slice(i, 1))["anchors"][0].as_py() for i in range(len(asked))]
    assert len(packs) == 1
    sent = pa.Table.from_batches(shared_passages._send_pieces(50, buckets)(packs.append_column("shared", pa.array([shared])).to_batches()))
    sizes = [len(x.as_py()) for x in sent["counts"]]
    assert len(sizes) == buckets and max(sizes) < 2 * sum(sizes) / buckets


@pytest.mark.parametrize("frequent", [1, 1 << 14])
def test_texts_with_one_hash_are_still_told_apart(monkeypatch, frequent):
    """With a hash of two values nearly all passages collide; what is cut must not change."""
    random.seed(5)
    passages = ["".join(random.choice("abc ") for _ in range(70)) for _ in range(12)]
    texts = [" ".join([str(i), *random.choices(passages, k=4)]) for i in range(40)]
    names = ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def cut() -> list[str]:
        packs = pa.Table.from_batches(shared_passages._pack(pa.table({"doc_id": range(len(texts)), "text": texts}).to_batches(10)))
        asked = pa.Table.from_batches(shared_passages._report_anchors(50, 3)(packs.to_batches()))
        known = pa.concat_tables(shared_passages._find_shared(asked.filter(pc.equal(asked["bucket"], b))) for b in range(3)).to_pylist()
        shared = pa.array([[k["anchors"] for k in known if k["block"] == b] for b in packs["block"].to_pylist()])
        packs = packs.append_column("shared", shared)
        sent = pa.Table.from_batches(shared_passages._send_pieces(50, 3)(packs.to_batches()))
        owners = [o for b in set(sent["bucket"].to_pylist())
                  for o in shared_passages._smallest_owners(50)(sent.filter(pc.equal(sent["bucket"], b))).to_pylist()]
        answers = pa.array([[{"bucket": o["bucket"], "owners": o["owners"]} for o in owners if o["block"] == b] for b in packs["block"].to_pylist()])
        return pa.Table.from_batches(shared_passages._cut(50, 3, names)(packs.append_column("answers", answers).to_batches()))["text"].to_pylist()

    monkeypatch.setattr(shared_passages, "FREQUENT", frequent)
    want = cut()
    hashes = shared_passages.span_hashes
    monkeypatch.setattr(shared_passages, "span_hashes", lambda *args: hashes(*args) % np.uint64(2) * np.uint64(1 << 21))
    assert cut() == want and sum(map(len, want)) < sum(map(len, texts)) / 2


@pytest.mark.parametrize("common", [0, 30_000])
def test_passages_of_earlier_documents_are_cut(spark, docs, rows, common):
    if common:
        rows = common_phrase_rows(common)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    texts = sorted((i, (t or "").encode()) for i, t, *_ in rows)
    first = {}
    for i, text in texts:
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], i)
    got = by_id(drop_shared_passages(docs))
    for i, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
        assert r.text == kept.decode("utf-8", "ignore") and r.source == "s"


def test_suffixes_and_common_prefixes():
    random.seed(2)
    strings = ["".join(random.choice("ab") for _ in range(random.randrange(12))) for _ in range(50)]
    lengths = np.array([len(s) for s in strings])
    owner, size, common = sorted_suffixes(np.frombuffer("".join(strings).encode(), np.uint8), np.cumsum(lengths), lengths)
    got = [strings[i][len(strings[i]) - n:] for i, n in zip(owner, size)]
    assert got == sorted(s[k:] for s in strings for k in range(len(s) + 1))
    assert list(common[1:]) == [len(os.path.commonprefix(pair)) for pair in zip(got, got[1:])]


def test_byte_bpe_equals_tiktoken(spark, docs, rows):
    import tiktoken
    vocabulary = [bytes([b]) for b in range(256)]
    vocabulary += [v.encode() for v in ["ka", "lo", " k", " ka", "mi", "lomi", "é", "té", "aa", "aaaa", " lo", "mika", "kalo", "\n\n"]]
    peer = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    got = by_id(byte_bpe.encoding_digests(docs, vocabulary))
    ids = by_id(byte_bpe.encode_documents(docs, vocabulary))
    for i, text, *_ in rows:
        expected = peer.encode_ordinary(text or "")
        assert list(ids[i].ids) == expected and got[i].n_tokens == len(expected)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_tokenizer_is_kept_for_the_next_task():
    """Each task brings its own copy of the vocabulary; an equal one finds what was learnt, another doesn't."""
    vocabulary = [bytes([b]) for b in range(256)] + [b"ka"]
    first = byte_bpe.tokenizer(tuple(vocabulary), byte_bpe.PATTERN)
    assert first.count(["kaka lo"]) == [5] and byte_bpe.tokenizer(tuple(bytes(bytearray(v)) for v in vocabulary), byte_bpe.PATTERN) is first
    assert byte_bpe.tokenizer((*vocabulary, b" lo"), byte_bpe.PATTERN).count(["kaka lo"]) == [3]


def test_counting_splits_only_new_pieces():
    """Texts made up of letters, marks and white space of all kinds have as many ids as encoding gives."""
    random.seed(3)
    signs = [*"aZ5.'\n\t\r\x1c\x85\xa0éđế—“日\u2003\u3000\x00", "'s", "n't", "  ", "\n\n", *" " * 6, *"ab" * 3]
    texts = [None, "", *("".join(random.choices(signs, k=random.randrange(14))) for _ in range(3000)), "ka lo"]
    bpe = byte_bpe.ByteBpe([bytes([b]) for b in range(256)] + [b"ka", b"\n\n", b"  ", b" a"])
    expected = [len(ids) for ids in bpe.encode([text or "" for text in texts])]
    split, done = bpe.split, []
    bpe.split = lambda text: done.append(text) or split(text)
    assert bpe.count(texts) == expected and len(done) == len(set(done))
    done.clear()
    assert bpe.count(texts[::-1]) == expected[::-1] and not done
    assert byte_bpe.ByteBpe(bpe.pieces, r"\S+|\s").count(["ka  ka", None]) == [4, 0]


def test_rank_file(tmp_path):
    (tmp_path / "ranks").write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in reversed(list(enumerate([b"b", b"a", b"ab"])))))
    assert byte_bpe.read_ranks(str(tmp_path / "ranks")) == [b"b", b"a", b"ab"]


def test_nearest_vectors(spark):
    random.seed(4)
    vectors = [[random.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(6)] for _ in range(400)]
    vectors[7], vectors[11], vectors[13], vectors[21:60] = None, [None] * 6, [float("nan")] * 6, [vectors[20]] * 39
    data = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<float>") \
        .select("vec_id", scaled_vector(F.col("v")).alias("vector"), (F.col("vec_id") % 10 == 0).alias("is_query"))
    whole = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in enumerate(vectors) if i not in (7, 11, 13)}
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_matches(data, 5, n_pivots=8, group_queries=7, slice_rows=90).collect()}
    expected = {}
    for q in range(0, 400, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(best)}
    assert got == expected


def test_buckets_waste_the_least_padding():
    lengths, counts = np.array([1, 2, 5, 6, 20]), np.array([5, 1, 4, 4, 1])
    choices = [sorted([*some, 20]) for some in itertools.combinations([1, 2, 5, 6], 2)]
    waste = [sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts)) for bounds in choices]
    assert best_boundaries(lengths, counts, 3) == choices[waste.index(min(waste))]
    assert best_boundaries(lengths, counts, 9) == [1, 2, 5, 6, 20]


def test_boundaries_equal_those_of_every_choice():
    rng = np.random.default_rng(8)
    for _ in range(60):
        lengths = np.sort(rng.choice(5000, 9, replace=False))
        counts = rng.integers(1, 50, 9)
        for buckets in (1, 2, 4):
            wasted = [sum(int(c) * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts)) for bounds in (
                best_boundaries(lengths, counts, buckets), *([*some, lengths[-1]] for some in itertools.combinations(lengths[:-1], buckets - 1)))]
            assert wasted[0] == min(wasted)


def test_lengths_are_padded_no_further_than_needed(spark):
    rows = spark.createDataFrame([(i, 1001 if i < 50 else 3003) for i in range(90)], "doc_id long, n_tokens long")
    assert {r.padding for r in pack(rows, F.col("n_tokens"), buckets=2).collect()} == {0}


def test_toxicity_reads_texts_without_spaces(spark):
    """Invented strings of Chinese characters; one pair, never at the start, marks the toxic ones."""
    random.seed(3)
    mild = [chr(0x4E00 + i) for i in range(300)]
    rows = []
    for i in range(400):
        text = [random.choice(mild) for _ in range(60)]
        if i % 2:
            text[random.randint(20, 50)] = chr(0x6000) + chr(0x6001)
        rows.append((i, "".join(text), "zh"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    assert all(r.toxic == bool(r.doc_id % 2) for r in toxicity_scores(docs, labels).collect())


def test_vectors_of_different_length_are_refused(spark):
    rows = spark.createDataFrame([(i, [1] * (3 if i == 7 else 4), i == 0) for i in range(20)], "vec_id long, vector array<long>, is_query boolean")
    with pytest.raises(ValueError, match="3 to 4 components"):
        top_matches(rows)


def test_batches_hold_every_document_once(docs, rows):
    got = pack(docs, batch_tokens=300, buckets=4, shard_rows=20).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    batches = {}
    for r in got:
        assert r.padding >= 0 and r.n_tokens == len(re.findall(r"\S+", {i: t or "" for i, t, *_ in rows}[r.doc_id]))
        batches.setdefault(r.batch_id, []).append(r)
    for batch in batches.values():
        assert sorted(r.slot for r in batch) == list(range(len(batch)))
        assert len(batch) == 1 or sum(r.bucket_tokens for r in batch) <= 300


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 5), (9, 8), (8, 7), (7, 6), (2, 2), (10, 6), (10, 11)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 6, 9: 6, 10: 6, 11: 6}


def merged(counts, name):
    """The counts added up under new names."""
    result = collections.Counter()
    for key, n in counts.items():
        result[name(key)] += n
    return result


@pytest.mark.parametrize("filler", [1, 800_000])
def test_cross_entropy_difference(spark, docs, rows, filler):
    """Against plain dictionaries of word pairs; documents with even ids are the target set, and one row is repeated.
    A long made-up text makes the other words a tiny share of the corpus, which must not change what is kept."""
    long = (1001, "filler " * filler, None, "s", 1, "c")
    docs = docs.unionByName(docs.filter(F.col("doc_id") == rows[3][0])).unionByName(spark.createDataFrame([long], SCHEMA))
    rows = [*rows, rows[3], long]
    tokens = {i: ["", *re.findall(r"[^\x20\x09-\x0D]+", lower(text)), ""] for i, text, *_ in rows}
    targets = {i for i, *_ in rows if i % 2 == 0}
    models = []
    for chosen in (targets, set(tokens)):
        pairs = collections.Counter(p for i, *_ in rows if i in chosen for p in zip(tokens[i], tokens[i][1:]))
        models.append((pairs, collections.Counter(w for _, w in pairs.elements())))
    rare = {w for w, n in models[1][1].items() if n < 3}
    assert rare and len(rare) < len(models[1][1])


    def known(word):
        return None if word in rare else word

    models = [(merged(pairs, lambda p: (known(p[0]), known(p[1]))), merged(single, known)) for pairs, single in models]
    every_pair, every_word = models[1]

    def loss(model, before, word):
        pairs, single = model
        alone = (single[word] + 1) / (single.total() + len(every_word))
        return -math.log2((pairs[before, word] * (every_pair[before, word] >= 3) + 4 * alone) / (single[before] + 4))

    got = cross_entropy_difference(docs, docs.filter("doc_id % 2 = 0")).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, *_ in rows)
    for r in got:
        steps = list(zip(tokens[r.doc_id], tokens[r.doc_id][1:]))
        target, background = (sum(loss(m, known(a), known(b)) for a, b in steps) / len(steps) for m in models)
        assert r.n_tokens == len(steps)
        assert (r.target_loss, r.background_loss, r.score) == pytest.approx((target, background, target - background))


def test_losses_do_not_depend_on_the_number_of_buckets(spark, docs, monkeypatch):
    """A large corpus has so many buckets that some get a single word or pair from a block."""
    def losses():
        got = cross_entropy_difference(docs, docs.filter("doc_id % 2 = 0")).collect()
        return sorted((r.doc_id, r.n_tokens, r.target_loss, r.background_loss) for r in got)

    few = losses()
    monkeypatch.setattr(language_models, "BUCKET_BYTES", 100)
    assert losses() == few


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (drop_repeated_lines(none), exact_duplicates(none), near_duplicates(none), drop_shared_passages(none), pack(none),
                   byte_bpe.encoding_digests(none, [bytes([b]) for b in range(256)]), quality_scores(none, labels),
                   toxicity_scores(none, labels), cross_entropy_difference(none, labels),
                   top_matches(spark.createDataFrame([], "vec_id long, vector array<long>, is_query boolean"))):
        assert result.count() == 0
