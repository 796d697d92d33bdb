"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon maps words to symbols (insult, threat, target, negation, reported
speech, pause); every other word is plain. A cascade of transducers then rewrites each
clause's symbols: negation turns a following insult or threat into a negated
one, up to the next pause; reported speech marks those that are quoted; and a target
close by makes them aimed. The strongest outcome is the clause's kind, and each
kind has a weight, so a document is scored by its clauses, not by bare words.

Insults are learned: words found in many different clauses of toxic documents
and hardly ever in clean ones. The weights of the clause kinds are fitted by
logistic regression. Both use at most ``TRAINING_ROWS`` labelled documents,
chosen by a hash of their id.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

TRAINING_ROWS = 10_000
SLICE_ROWS = 250
INSULT_WORDS = 2_000
MIN_CLAUSES = 5
MIN_LIFT = 3.0
# How many words a target may be away from what is aimed at it, and how many a negation covers.
REACH = 3
NEGATION_REACH = 6

# Verbs of English, German, French and Spanish that threaten, as stems and the endings they take ("-" is none),
# then forms that follow no such rule.
THREAT_VERBS = (
    ("kill hurt beat destroy shoot stab stabb", "- s ed en ing er"),
    ("töt umbring schlag schläg", "e en est et st t te ten end"),
    ("tu frapp", "er e es ons ez ent é ée és ait erai eras era eront"),
    ("mat golpe", "ar o as a amos an é ó aron aré arás ará ado ando"),
)
OTHER_THREATS = "shot getötet umgebracht schlug geschlagen détruire détruis détruit détruira destruir destruye destruyó destruiré"
# Words of the same languages with another fixed part in the grammar.
TARGETS = "you your he she they him her them du dich dein ihr euch er tu te vous il elle tú usted ellos"
NEGATIONS = "not no never nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás"
REPORTS = "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó"

# A colon does not end a clause, as it leads to what is reported.
CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|,")
# From the strongest to the weakest.
KINDS = ("aimed threat", "aimed insult", "threat", "insult", "reported", "negated")


class Transducer:
    """Rewrites symbols: ``opener`` starts a state of ``reach`` symbols in which ``rules`` apply, unless ``closer`` ends it."""

    def __init__(self, opener: str, reach: int, rules: dict[str, str], closer: str | None = None):
        self.opener, self.reach, self.rules, self.closer = opener, reach, rules, closer

    def __call__(self, symbols: list[str]) -> list[str]:
        out, state = [], 0
        for symbol in symbols:
            out.append(self.rules.get(symbol, symbol) if state else symbol)
            state = self.reach if symbol == self.opener else 0 if symbol == self.closer else max(0, state - 1)
        return out


def _backwards(step: Transducer):
    return lambda symbols: step(symbols[::-1])[::-1]


_AIM = Transducer("target", REACH, {"insult": "aimed insult", "threat": "aimed threat"})
GRAMMAR = (
    Transducer("negation", NEGATION_REACH, {"insult": "negated", "threat": "negated"}, "pause"),
    Transducer("report", 10**9, {"insult": "reported", "threat": "reported"}),
    _AIM,
    _backwards(_AIM),
)


def fixed_lexicon() -> dict[str, str]:
    threats = [stem + ending.strip("-") for stems, endings in THREAT_VERBS for stem in stems.split() for ending in endings.split()]
    groups = {"threat": [*threats, *OTHER_THREATS.split()], "target": TARGETS.split(), "negation": NEGATIONS.split(), "report": REPORTS.split(), "pause": [","]}
    return {word: symbol for symbol, words in groups.items() for word in words}


def clauses(text: str | None) -> list[list[str]]:
    """Lower-cased words of every clause that has any."""
    return [words for part in CLAUSE_END.split((text or "").lower()) if (words := WORD.findall(part))]


def clause_kind(words: list[str], lexicon: dict[str, str]) -> str | None:
    """The strongest of ``KINDS`` that the grammar finds in a clause, or none."""
    symbols = [lexicon.get(word, "") for word in words]
    if "insult" not in symbols and "threat" not in symbols:
        return None
    for step in GRAMMAR:
        symbols = step(symbols)
    return min((symbol for symbol in symbols if symbol in KINDS), key=KINDS.index)


def clause_profile(text: str | None, lexicon: dict[str, str]) -> list[float]:
    """How many clauses are of each kind (as a logarithm), and the share of all clauses that are of any."""
    parts = clauses(text)
    found = Counter(clause_kind(words, lexicon) for words in parts)
    return [float(np.log1p(found[kind])) for kind in KINDS] + [1 - found[None] / len(parts) if parts else 0.0]


def _clause_key(words: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b(" ".join(words).encode(), digest_size=8).digest(), "little", signed=True)


def learned_insults(training: DataFrame) -> list[str]:
    """Words typical of toxic rows ``(text, label)``, by the different clauses they occur in.

    Counting different clauses, not documents, keeps the vocabulary of one much
    copied document out.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), SLICE_ROWS):
                part = frame.iloc[start : start + SLICE_ROWS]
                found = {(word, _clause_key(words), label) for text, label in zip(part["text"], part["label"]) for words in clauses(text) for word in words}
                yield pd.DataFrame(list(found), columns=["word", "clause", "label"])

    seen = (
        training.mapInPandas(batches, "word string, clause long, label int")
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    totals = F.broadcast(seen.agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean")))
    lift = F.log((F.col("toxic") + 0.5) / F.col("all_toxic")) - F.log((F.col("clean") + 0.5) / F.col("all_clean"))
    typical = seen.crossJoin(totals).select("word", "toxic", lift.alias("lift")).where((F.col("toxic") >= MIN_CLAUSES) & (F.col("lift") >= MIN_LIFT))
    return [row["word"] for row in typical.orderBy(F.desc(F.col("toxic") * F.col("lift")), "word").limit(INSULT_WORDS).collect()]


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, label_column: str = "toxic") -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1) of every row of ``docs``.

    Only labels for which ``held_out``, an expression over ``doc_id``, is false
    are learned from; without both kinds of label every score is 0. Null and
    empty texts hold no clause and get the score of a text without matches. Rows that
    repeat an id are scored each by its own text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where(F.col(label_column).isNotNull() & ~held_out).select("doc_id", F.col(label_column).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    training = rows.join(F.broadcast(known), "doc_id").select("text", "label").persist()
    lexicon = dict.fromkeys(learned_insults(training), "insult") | fixed_lexicon()

    @F.pandas_udf("array<double>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([clause_profile(text, lexicon) for text in texts])

    weights, bias = np.zeros(len(KINDS) + 1), -np.inf
    if training.select("label").distinct().count() == 2:
        fitted = LogisticRegression(featuresCol="x", labelCol="label", regParam=1e-3).fit(training.select(array_to_vector(profile("text")).alias("x"), "label"))
        weights, bias = fitted.coefficients.toArray(), fitted.intercept
    training.unpersist()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        profiles = np.array([clause_profile(text, lexicon) for text in texts]).reshape(-1, len(weights))
        return pd.Series(1 / (1 + np.exp(-(profiles @ weights + bias))))

    return rows.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score and decision for every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), held_out)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
