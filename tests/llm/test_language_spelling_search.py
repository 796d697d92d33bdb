"""Language identification, spelling groups and ranked search against plain Python, on made-up rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadence.llm import language, ranked_search, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_letter_apart(a, b):
    """By trying every edit of the shorter word, or of both where they are equally long."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("part_words", [4, 1 << 14])
def test_spelling_groups_equal_comparing_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(5)
    words = {"".join(rng.choice("abÿ") for _ in range(rng.randrange(6, 10))): rng.choice([5, 6, 30, 151, 5000]) for _ in range(150)}
    words |= {"x" * 5000: 7, "x" * 5001: 40, "x" * 4000 + "y" + "x" * 999: 9, "alonealone": 5}
    found = {r.word: r for r in spelling.spelling_groups(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {word: [other for other in words if one_letter_apart(word, other)] for word in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    assert set(found) == set(words)
    for word, row in found.items():
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (words[word], len(near[word]), form[word], words.get(form[word]), root(word))


def test_vocabulary_counts_runs_of_letters(spark):
    rows = [("Straße Straße STRAßE strasse1strasse", 1), (None, 2), ("", 3), ("ÉCOLES école-écoles", 4), ("Straße", 1)]
    docs = spark.createDataFrame(rows, "text string, word int")
    found = dict(spelling.vocabulary(docs, 6, 1).collect())
    # only A-Z change case, so É and é stay apart
    assert found == {"straße": 4, "strasse": 2, "Écoles": 1, "écoles": 1}
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def plain_ranking(texts, queries, k):
    """Every document scored for every query, from dictionaries of counts."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(term.findall((text or "").translate(LOWER)))) for i, text in texts]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(word for _, c in counts for word in c)
    for query, text in queries.items():
        scores = []
        for i, c in counts:
            spread = 50 + 50 * sum(c.values()) * n_docs // n_terms
            parts = (
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1))) * (10**9 * c[word] // (1000 * c[word] + 20 * spread))
                for word in set(term.findall(text.translate(LOWER)))
                if c[word]
            )
            scores.append((-sum(parts), math.inf if i is None else i))
        yield from ((query, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score < 0)


@pytest.mark.parametrize("shard_bytes,block_terms", [(300, 3), (1 << 20, 1 << 20)])
def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, shard_bytes, block_terms):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "SPLIT_AT_ONCE", 4)
    rng = random.Random(4)
    vocabulary = [f"{rng.choice('aäZ')}{int(rng.paretovariate(0.7)) % 90}" for _ in range(500)]
    texts = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(25)))) for i in range(300)]
    # copies, a long text, missing ids and texts
    texts += [(i, "a1 Z2 a3") for i in range(300, 340)] + [(400, "a1, " * 20_000), (401, None), (None, "a1 a2 only_here"), (None, "")]
    queries = {1: "a1 A1 ä2; Z3", 2: "only here", 3: "nowhere", 4: "", 5: " ".join(vocabulary[:60])}
    table = spark.createDataFrame([(i, text, "x") for i, text in texts], "doc_id long, text string, score string").repartition(3)
    items = spark.createDataFrame([*queries.items(), (6, None), (2, "here")], "item_id long, text string")
    index = ranked_search.build_index(table, str(tmp_path / "index"))
    found = ranked_search.search(index, items, k=7).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == list(plain_ranking(texts, queries, 7))
    empty = ranked_search.build_index(table.limit(0), str(tmp_path / "empty"))
    assert ranked_search.search(empty, items).count() == 0
    assert ranked_search.search(index, items.limit(0)).count() == 0


def test_language_of_held_out_texts(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").where("text is not null and lang is not null")
    found = language.document_languages(spark, sf_dir).where("held_out").join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) > 200 and sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)


def test_language_of_odd_texts(spark):
    known = [(i, f"{text} {i}", lang, 0) for i in range(5) for lang, text in (("en", "where is the old house on the hill"), ("de", "das alte Haus steht auf dem Hügel"))]
    odd = [(10, None, None, 0), (10, "", "en", 0), (11, "12 + 30 = _42 ²", "en", 0), (12, "DAS HAUS STEHT auf dem HÜGEL", None, 0), (None, "the old house " * 100_000, None, 0)]
    docs = spark.createDataFrame(known + odd, "doc_id long, text string, lang string, score int")
    found = [tuple(r) for r in language.identified_languages(docs, F.col("doc_id") >= 10).where("doc_id is null or held_out").select("doc_id", "lang_pred").collect()]
    assert sorted(found, key=str) == sorted([(10, "und"), (10, "und"), (11, "und"), (12, "de"), (None, "en")], key=str)
    nothing = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.languages(docs, nothing).collect()} == {"und"}
    assert language.languages(docs.limit(0), nothing).count() == 0


def test_close_languages_are_marked_uncertain(spark):
    same = [(i, f"the very same words number {i}", lang) for i, lang in enumerate(["en", "xx"] * 20)]
    docs = spark.createDataFrame(same, "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    assert not any(r.certain for r in language.languages(docs, model).collect())
