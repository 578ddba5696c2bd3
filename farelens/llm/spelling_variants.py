"""Group the spellings of a word: each rare spelling points to a much more frequent near word.

Two words one edit apart have letter multisets that, written as binary vectors, differ in at most
two places. So if the letters are dealt into a few parts, all parts but two are equal, and each
choice of two parts to leave out gives one exact signature. One edit also leaves the first or the
last half of a word as it was, which joins the signature. Words that share a signature are found
by an equi-join and then compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.line_dedup import lower_ascii
from farelens.session import written

#: Letters of a word after A-Z are lower-cased: a-z and U+00C0 to U+00FF.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))


def noisy_runs(docs: DataFrame, one_in: int = 97) -> DataFrame:
    """``word``: every run of letters of every text, lower-cased, about one in ``one_in`` of them
    with a letter missing, as chosen by a checksum of document and run."""
    runs = docs.filter("text is not null").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
        F.explode(F.regexp_extract_all(lower_ascii(F.col("text").cast("string")), F.lit(r"[a-zÀ-ÿ]+"), F.lit(0))).alias("run")) \
        .withColumn("chance", F.crc32(F.concat("doc", F.lit(":"), "run")))
    at = (F.col("chance") % F.length("run")).cast("int")
    shorter = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    return runs.select(F.when(F.col("chance") % one_in == 0, shorter).otherwise(F.col("run")).alias("word"))


def frequent_words(runs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for words long and frequent enough."""
    return runs.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= min_count)


def _signatures(word: Column, parts: int) -> Column:
    """Hashes of the letters outside each choice of two parts. A letter outside ``LETTERS`` is in no
    part and always counts, so words that differ in such a letter need it compared elsewhere."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    dealt = [LETTERS[i::parts] for i in range(parts)]
    return F.array(*[F.xxhash64(F.lit(i), F.translate(letters, dealt[a] + dealt[b], ""))
                     for i, (a, b) in enumerate(combinations(range(parts), 2))])


def _halves(word: Column) -> Column:
    """Hashes of the first and last half, for this word as the shorter and as the longer of two."""
    n = F.length(word)
    sizes = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    return F.array_distinct(F.array(*[h for k in sizes for h in (
        F.xxhash64(F.lit("first"), F.substr(word, F.lit(1), k)), F.xxhash64(F.lit("last"), F.substr(word, n - k + 1, k)))]))


def near_words(words: DataFrame, parts: int = 4) -> DataFrame:
    """``word``, ``other``, ``other_n`` for all pairs, both ways round, of distinct ``word`` values made of
    ``LETTERS`` that differ by exactly one inserted, deleted or replaced letter."""
    keyed = words.select("word", "n", F.explode(_signatures(F.col("word"), parts)).alias("letters")) \
        .select("word", "n", "letters", F.explode(_halves(F.col("word"))).alias("half")) \
        .select("word", "n", F.xxhash64("letters", "half").alias("key"))
    # Spark would judge the signatures by the size of the words they are made of, and send them whole to every executor.
    a, b = keyed.alias("a"), keyed.hint("merge").alias("b")
    near = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word"))
                  & (F.abs(F.length("a.word") - F.length("b.word")) <= 1) & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = near.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"),
                        F.col("b.n").alias("other_n")).distinct()
    ways = F.array(F.struct("word", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(ways))


def _last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps taken; a
    form is at least twice as frequent as its word, so chains are short and never close."""
    links = written(links, "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(links.join(ahead.hint("merge"), "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "forms")
        if links.filter("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of ``words``.

    ``words`` has distinct non-null ``word`` values made of ``LETTERS``, and ``n``. ``n_near`` counts the
    words one edit away; ``form`` is the most frequent of them (of equally frequent ones the first in
    code-point order) if it is at least ``times`` (2 or more) as frequent as the word, with ``form_n``
    occurrences, else null. ``root`` is reached from the word by following forms to the last; a word
    without a form is its own root. An empty table gives an empty result. Other columns are dropped.
    """
    words = written(words.select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    taken = -F.col("best.rank") >= times * F.col("n")
    found = written(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(taken, F.col("best.other")).alias("form"),
        F.when(taken, -F.col("best.rank")).alias("form_n")), "near_words")
    roots = _last_forms(found.filter("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
