"""Packing, chat formatting, personal data and the trained models, on made-up rows."""

import functools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import chat, katz, packing, pii, quality, toxicity


def test_packing_round_trip(spark):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choice(["the", "Öl", "x1", "<|endoftext|>", "\n\n"]) for _ in range(rng.choice([0, 5, 40, 300]))) for i in range(60)} | {60: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    rows = packing.packed_documents(docs, capacity=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        pieces = sorted((r.piece, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 128
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 128 + 1
    assert packing.packed_documents(docs.limit(0), capacity=128).count() == 0


def test_plan_places_every_piece_near_the_bound():
    counts = {700: 40, 650: 40, 330: 37, 341: 51, 3: 5, 1000: 4}
    plan = packing.shortest_plan(counts, 1000)
    assert {n: sum(run[2] for run in plan.runs if run[0] == n) for n in counts} == counts
    # 84 pieces need a sequence each; 40 others fit beside them and 48 remain, three to a sequence at best
    assert 100 <= plan.sequences <= 102


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>", "[\\INST]", "", None, "plain\n", "[ROLE]x[TEXT]<<SYS>>"]
    rows = [(1, n, ["user", "assistant", "tool\n", None][n % 4], text, 0) for n, text in enumerate(texts)] + [(None, None, None, None, 1), (2, 0, "assistant", "first", 2)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, loss int")
    template = chat.Template()
    for text in texts:
        assert template.unescape(template.escape(text or "")) == (text or "")
    segments = chat.format_conversations(table).where("conv_id = '1'").collect()
    assert [template.unescape(r.text) for r in segments if r.loss] == ["<\\s>", "plain\n"]
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[1].in_order) == (7, 10, False)
    assert found[2].in_order is False and found[None].n_turns == 1


# invented addresses and numbers
PERSONAL = "Mail a.b+c@mail.example.com, or 10.0.0.255 and 300.1.1.1; card 4111 1111-1111 1111! +1 (202) 555-0101 @x a@b@c.de"


def test_patterns_match_plain_regular_expressions():
    found = [(pii.KINDS[k], PERSONAL[a:b]) for k, a, b in pii.pattern_spans(PERSONAL)]
    assert found == [("email", "a.b+c@mail.example.com"), ("email", "b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (202) 555-0101")]
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("a1@.+- 2(") for _ in range(60))
        emails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(a, b) for k, a, b in pii.pattern_spans(text) if k == 0] == emails


@pytest.fixture(scope="module")
def numbers_field(spark):
    """Made-up calls, prices and orders: no number is a real one."""
    rng = random.Random(4)
    texts = [f"call +1 (202) 555-{i:04d} now, order {rng.randrange(10**9, 10**10)} of {rng.randrange(1, 999)} items" for i in range(300)]
    return pii.train_field(spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string"))


def added_by_field(text, field):
    base, failed = pii.checked_spans(text)
    return [(pii.KINDS[kind], text[start:end]) for kind, start, end in pii.field_spans(text, base, failed, field)]


def test_number_is_found_again_without_its_marks(numbers_field, monkeypatch):
    rng = random.Random(6)
    planted, between = [], " and more text" * 50
    for _ in range(100):
        area, local = rng.randrange(200, 999), f"{rng.randrange(200, 999)}-{rng.randrange(10**4):04d}"
        again = rng.choice([f"{area}-{local}", f"{area}{local.replace('-', '')}", f"1{area}{local.replace('-', '')}", f"{area}.{local.replace('-', '.')}"])
        other = rng.randrange(10**9, 10**10)
        planted.append((f"call +1 {area} {local}{between} order {other}, {again}, {again} or order {other}", again))
    assert all(added_by_field(text, numbers_field) == [("phone", again)] * 2 for text, again in planted)
    monkeypatch.setattr(pii, "_skip_links", lambda text, tokens: [])
    assert not any(added_by_field(text, numbers_field) for text, _ in planted)


def test_repeated_number_that_fails_its_check_stays_unmarked(spark):
    # the first number passes the check digit, the second doesn't; both are made up
    texts = ["card 4111111111111111"] * 50 + ["code 4111111111111112 " * 40]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.spans == r.base == (["card:5:21"] if r.doc_id < 50 else []) for r in found)


def test_personal_data_of_odd_rows(spark):
    # invented address; the columns base and spans clash with those of the result
    rows = [(1, None, "x", 1), (1, "write to a.b@mail.example.com", "x", 1), (1, "write to a.b@mail.example.com", "x", 1), (None, "", "x", 1), (2, "1 " * 500_000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string, spans int")
    found = sorted((r.doc_id or 0, r.spans) for r in pii.personal_data(docs).collect())
    assert found == [(0, []), (1, []), (1, ["email:9:29"]), (1, ["email:9:29"]), (2, [])]
    assert pii.personal_data(docs.limit(0)).count() == 0


def test_addresses_of_any_look_share_what_their_shapes_show(spark):
    # invented addresses, each of another look
    mails = [f"{'a.' * (i % 9)}b{'7' * (i // 9 + 1)}@mail.example.com" for i in range(1, 27)] + ["x" * 40 + "1@mail.example.com"]
    rows = [(i, f"write to {mail} in 2020") for i, mail in enumerate(mails)]
    field = pii.train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    beliefs = field.beliefs([pii._shape(mail) for mail in mails], [0] * len(mails), np.zeros((len(mails), len(pii.LABELS))), [], [])
    assert {int(np.argmax(belief)) for belief in beliefs} == {pii.LABELS.index("email")}


def plain_katz(texts, order):
    """Counts of words, and the recursive probability of a word after others, counted with dictionaries."""
    lines = [[None, *text.lower().split(), None] for text in texts]
    counts = [Counter((word,) for line in lines for word in line[1:])]
    counts += [Counter(gram for line in lines for gram in zip(*(line[at:] for at in range(size)))) for size in range(2, order + 1)]
    total = sum(counts[0].values())

    def discounts(counts):
        times = Counter(counts.values())
        lost = katz.good_turing([times[r] for r in range(1, katz.DISCOUNTED + 2)])
        return lambda c: lost[c] if c <= katz.DISCOUNTED else katz.RESERVED

    lost = [discounts(of_size) for of_size in counts]
    followers = {}
    for of_size in counts[1:]:
        for gram in of_size:
            followers.setdefault(gram[:-1], []).append(gram[-1])

    @functools.cache
    def weight(history):
        size = len(history)
        left = sum(lost[size](counts[size][*history, w]) for w in followers[history]) / counts[size - 1][history]
        return left / (1 - sum(after(history[1:], w) for w in followers[history]))

    def after(history, word):
        size, gram = len(history), (*history, word)
        if not history:
            return (counts[0][gram] - lost[0](counts[0][gram])) / total if counts[0][gram] else sum(map(lost[0], counts[0].values())) / total
        if counts[size][gram]:
            return (counts[size][gram] - lost[size](counts[size][gram])) / counts[size - 1][history]
        return (weight(history) if counts[size - 1][history] else 1) * after(history[1:], word)

    return Counter({word: n for (word,), n in counts[0].items()}), after


def test_discounts_come_from_the_counts_of_counts(spark, sf_dir):
    texts = [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").where("text is not null").select("text").collect()]
    words = [text.lower().split() for text in texts]
    for size in (1, 2, 3):
        times = Counter(Counter(gram for line in words for gram in zip(*(line[at:] for at in range(size)))).values())
        lost = katz.good_turing([times[r] for r in range(1, katz.DISCOUNTED + 2)])
        # the least-squares line through the logarithms, and the discounts of its values
        x, y = np.log(range(1, 7)), np.log([times[r] for r in range(1, 7)])
        slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
        n = {r: math.exp(y.mean() + slope * (math.log(r) - x.mean())) for r in range(1, 7)}
        common = 6 * n[6] / n[1]
        want = [r - r * ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) for r in range(1, 6)]
        assert list(lost) == pytest.approx([0, *want]) and all(0 < a < r for r, a in enumerate(want, 1))
        assert max(abs(a - 0.5) for a in want) > 0.05
    for times in ([0] * 6, [3, 0, 0, 0, 0, 0], [1, 5, 9, 9, 9, 9]):
        assert all(0 < a < r for r, a in enumerate(katz.good_turing(times)[1:], 1))


def test_tokens_of_very_long_runs():
    folder = os.environ["TOKENIZER_DIR"]
    mine, theirs = packing.ByteBpe(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000 + "a", "\n" * 2_000_000 + "b c", "x" * 2_000_000, "a<|endoftext|>" + " " * 30_000):
        assert mine.ids(text) == theirs.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("group_bytes,order", [(40, 3), (1 << 24, 3), (40, 2), (40, 4), (40, 1)])
def test_katz_equals_plain_counting(spark, monkeypatch, group_bytes, order):
    monkeypatch.setattr(katz, "GROUP_BYTES", group_bytes)
    rng = random.Random(2)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(12))) for _ in range(400)]
    probes = ["W1 w2", "unknown w1", "w1 unknown unknown", "", " ".join(rng.choice(vocabulary) for _ in range(300))]
    docs = spark.createDataFrame([*enumerate([*texts, *probes]), (None, "w1"), (None, None)], "doc_id long, text string").repartition(3)
    words, after = plain_katz(texts, order)
    histories = [(None,), ("w1",), ("w2",), ("unknown",), (None, "w1"), ("w1", "w1"), ("w2", "w1"), ("unknown", "w1")]
    for history in (history for history in histories if len(history) < order):
        assert sum(after(history, word) for word in [*words, "unknown"]) == pytest.approx(1, abs=1e-9)
    found = {r.doc_id: r for r in katz.katz_scores(docs, F.col("doc_id") >= len(texts), order).collect()}
    assert len(found) == len(texts) + len(probes) + 1 and found[None].n_tokens == 3
    size = sum(words.values()) + len(words) + 1
    for doc_id, text in enumerate([*texts, *probes]):
        line = [None, *text.lower().split(), None]
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(line) - 1, sum(words[w] > 0 for w in line[1:]), sum(words.values()))
        assert row.base_score == pytest.approx(sum(np.log10((words[w] + 1) / size) for w in line[1:]), abs=1e-9)
        assert row.score == pytest.approx(sum(np.log10(after(tuple(line[max(0, at - order + 1) : at]), line[at])) for at in range(1, len(line))), abs=1e-9)


def test_katz_judges_a_word_by_the_two_before_it(spark):
    rows = [*enumerate(["red now warm", "blue now cold"] * 20), (100, "red now warm"), (101, "red now cold"), (102, "so now warm"), (103, "so now cold")]
    found = {r.doc_id: r.score for r in katz.katz_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()}
    assert found[102] == pytest.approx(found[103]) and found[100] > found[101] + 1


def test_katz_without_rows_or_learned_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert katz.katz_scores(docs.limit(0), F.lit(False)).count() == 0
    assert {(r.doc_id, r.n_known, r.score) for r in katz.katz_scores(docs, F.lit(True)).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}


@pytest.mark.parametrize("scores,column,folds", [(quality.document_quality, "quality", 3), (toxicity.document_toxicity, "toxic", 5)])
def test_held_out_accuracy(spark, sf_dir, scores, column, folds):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = scores(spark, sf_dir).join(labels, "doc_id").where("held_out").select("score", "predicted", column).collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r[column] for r in rows) >= 0.93 * len(rows)


def test_quality_filter_judges_each_row_by_its_text(spark, sf_dir):
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scores = {r.doc_id: r.score for r in quality.document_quality(spark, sf_dir).collect()}
    assert sorted(r.doc_id for r in quality.without_low_quality(docs, labels).collect()) == sorted(i for i, score in scores.items() if score >= 0.5)
    unnamed = docs.withColumn("copy", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("doc_id", F.when(~F.col("copy"), F.col("doc_id")))
    left = quality.without_low_quality(unnamed, labels)
    assert left.where("copy").count() == left.where("not copy").count() == sum(score >= 0.5 for score in scores.values())


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (3, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.quality_scores(docs, labels, F.lit(False)).collect()} == {0.5}
    assert {r.score for r in toxicity.toxicity_scores(docs, labels, F.lit(False)).collect()} == {0.0}


# made-up sentences; "fool" stands for a learned insult
CLAUSES = {
    "you fool": "aimed insult",
    "he is not a fool": "negated",
    "don't call him a fool": "negated",
    "he is not here, you fool": "aimed insult",
    "he said: you are a fool": "reported",
    "he killed them": "aimed threat",
    "ich töte dich": "aimed threat",
    "the weather will kill the corn": "threat",
    "fool": "insult",
    "tu es là": None,
    "he is here": None,
}


@pytest.mark.parametrize("text", CLAUSES)
def test_clauses_are_judged_by_their_path_through_the_grammar(text):
    lexicon = toxicity.fixed_lexicon() | {"fool": "insult"}
    (words,) = toxicity.clauses(text)
    assert toxicity.clause_kind(words, lexicon) == CLAUSES[text]
    profile = dict(zip(toxicity.KINDS, toxicity.clause_profile(text, lexicon)))
    assert [kind for kind, value in profile.items() if value] == ([CLAUSES[text]] if CLAUSES[text] else [])
