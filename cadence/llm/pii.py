"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find well-formed addresses and numbers. The random field then
labels every other token that holds a digit or an at sign. What the patterns
found enters as known labels, and what they tried and turned down (a number that
fails its check digit) as labels ruled out. Factors score a token's shape, the
labels of neighbouring tokens and, over any distance, the labels of tokens that
end in the same characters. Loopy message passing carries what one mention
shows to the others, so a number written without its country code or usual
marks is found where it recurs.

Each kind of factor is trained by itself (piecewise) as smoothed log ratios of
counts over all documents, with the patterns' own findings as labels. A token
that recurs outside a match, but resembles one inside, counts as unlabelled.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
SURE = 0.9
NEAR = 3  # characters between neighbouring tokens, at most
ALIKE = 7  # characters at the end that two mentions of one thing have in common
CHANCE = 10.0**-ALIKE  # how often unlike things end in the same digits
RULED_OUT = -50.0
SETTLED = 1e-3

_USER = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGES = ".,;:!?()[]{}<>\"'|"

Span = tuple[int, int, int]  # kind's number, start, end
Link = tuple[int, int]  # places of two tokens


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _USER:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _candidates(text: str) -> Iterator[tuple[bool, Span]]:
    """All that looks like personal data, by kind, then start, and whether it passes the kind's check."""
    for start, end in _emails(text):
        yield True, (0, start, end)
    for match in _IP.finditer(text):
        yield all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")), (1, *match.span())
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        yield 13 <= len(digits) <= 19 and passes_luhn(digits), (2, *match.span())
    for match in _PHONE.finditer(text):
        yield 9 <= sum(c in "0123456789" for c in match[0]) <= 15, (3, *match.span())


def checked_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The patterns' matches that pass their kind's check, and those that fail it."""
    found: tuple[list[Span], list[Span]] = ([], [])
    for passes, span in _candidates(text):
        found[not passes].append(span)
    return found


def pattern_spans(text: str) -> list[Span]:
    """All matches of the fixed patterns, by kind, then start."""
    return checked_spans(text)[0]


def _tokens(text: str) -> list[tuple[int, int]]:
    """Places of tokens with a digit or at sign, without the punctuation round them."""
    found = []
    for match in _TOKEN.finditer(text):
        token = match[0]
        start = match.start() + len(token) - len(token.lstrip(_EDGES))
        found.append((start, max(start, match.start() + len(token.rstrip(_EDGES)))))
    return [(start, end) for start, end in found if end > start]


def _shape(token: str) -> str:
    """What a token looks like as a whole.

    That is its at signs, digits, groups of digits, words and marks. Numbers above
    a limit look alike, so there are fewer than 70,000 shapes, however many tokens.
    """
    groups = re.findall(r"[0-9]+", token)
    words = len(re.findall(r"[^\W\d_]+", token))
    digits = min(sum(map(len, groups)), 21)
    return f"{min(token.count('@'), 2)}@{digits}/{min(len(groups), 5)}0{min(words.bit_length(), 4)}a" + "".join(mark for mark in "+-.:/" if mark in token)


def _ending(token: str) -> str:
    """The last ``ALIKE`` digits, or all letters and digits of a token with fewer digits; empty if those are few too."""
    digits = re.sub(r"[^0-9]+", "", token)
    if len(digits) >= ALIKE and "@" not in token:
        return digits[-ALIKE:]
    core = re.sub(r"[\W_]+", "", token).lower()
    return core if len(core) >= ALIKE else ""


def _neighbours(tokens: list[tuple[int, int]]) -> list[Link]:
    return [(at - 1, at) for at in range(1, len(tokens)) if tokens[at][0] - tokens[at - 1][1] <= NEAR]


def _skip_links(text: str, tokens: list[tuple[int, int]]) -> list[Link]:
    """The first token of each ending with every later one, so that any two mentions are two links apart at most."""
    links, first = [], {}
    for at, (start, end) in enumerate(tokens):
        ending = _ending(text[start:end])
        if ending and first.setdefault(ending, at) != at:
            links.append((first[ending], at))
    return links


def _token_labels(tokens: list[tuple[int, int]], spans: list[Span]) -> list[int]:
    """The label of the first span that each token meets, else 0."""
    ordered = sorted((start, end, kind + 1) for kind, start, end in spans)
    labels, at = [], 0
    for start, end in tokens:
        while at < len(ordered) and ordered[at][1] <= start:
            at += 1
        labels.append(ordered[at][2] if at < len(ordered) and ordered[at][0] < end else 0)
    return labels


class SkipChainField:
    """Log factors: per shape over the labels, and for neighbours and like tokens over pairs of labels."""

    def __init__(self, counts: dict[tuple[str, str], np.ndarray]):
        size = len(LABELS)
        prior = np.array([0.96] + [0.01] * (size - 1))
        self.unseen = np.log(prior)
        self.shapes = {key: np.log((seen[:size] + prior) / (seen.sum() + 1)) for (factor, key), seen in counts.items() if factor == "shape"}
        self.next, self.alike = (self._pairs(counts.get(("pair", kind)), unlike) for kind, unlike in (("next", 1.0), ("alike", CHANCE)))

    @staticmethod
    def _pairs(seen: np.ndarray | None, unlike: float) -> np.ndarray:
        """How much likelier each pair of labels is than by chance; ``unlike`` is added to the counts of different labels, 1 to equal ones."""
        size = len(LABELS)
        seen = np.zeros((size, size)) if seen is None else seen.reshape(size, size)
        joint = seen + seen.T + np.where(np.eye(size), 1.0, unlike)
        share = joint.sum(axis=0) / joint.sum()
        return joint / joint.sum() / np.outer(share, share)

    def beliefs(self, shapes: list[str], known: list[int], ruled_out: np.ndarray, near: list[Link], alike: list[Link]) -> np.ndarray:
        """Label probabilities of each token once the messages between linked tokens have settled.

        ``known`` holds labels that are certain, 0 for none; ``ruled_out`` marks
        labels that a token can't have.
        """
        own = np.array([self.shapes.get(shape, self.unseen) for shape in shapes])
        mentions = np.ones(len(shapes))
        for first, _ in alike:
            mentions[first] += 1
        for first, later in alike:
            mentions[later] = mentions[first]
        # like tokens look alike, which is evidence once and not once a mention
        own = own / mentions[:, None] + RULED_OUT * ruled_out
        certain = np.array(known) > 0
        own[certain] = RULED_OUT
        own[certain, np.array(known)[certain]] = 0
        # a pattern's match is whole, so it tells nothing about the tokens beside it
        near = [(a, b) for a, b in near if not known[a] and not known[b]]
        if near or alike:
            first, second = np.array(near + alike).T
            source, target = np.concatenate((first, second)), np.concatenate((second, first))
            is_near = np.tile(np.arange(len(first)) < len(near), 2)[:, None]
            back = np.roll(np.arange(len(source)), len(first))
            messages = np.zeros((len(source), len(LABELS)))
            step = change = 1.0
            while change > SETTLED:
                total = own.copy()
                np.add.at(total, target, messages)
                sent = total[source] - messages[back]
                sent = np.exp(sent - sent.max(axis=1, keepdims=True))
                sent = np.log(np.where(is_near, sent @ self.next, sent @ self.alike))
                moved = step * (sent - sent.max(axis=1, keepdims=True) - messages)
                messages += moved
                change = np.abs(moved).max()
                step *= 0.98  # so that messages settle even where a loop would swing for ever
            np.add.at(own, target, messages)
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def field_spans(text: str, base: list[Span], failed: list[Span], field: SkipChainField) -> list[Span]:
    """Spans of tokens that the random field is sure of and no pattern covers; parts of one number join."""
    tokens = _tokens(text)
    known = _token_labels(tokens, base)
    if all(known):
        return []
    ruled_out = np.zeros((len(tokens), len(LABELS)))
    for kind in {span[0] for span in failed}:
        ruled_out[:, kind + 1] = np.array(_token_labels(tokens, [span for span in failed if span[0] == kind])) > 0
    shapes = [_shape(text[start:end]) for start, end in tokens]
    beliefs = field.beliefs(shapes, known, ruled_out, _neighbours(tokens), _skip_links(text, tokens))
    added: list[Span] = []
    before = None
    for at, ((start, end), belief) in enumerate(zip(tokens, beliefs)):
        label = int(np.argmax(belief))
        if known[at] or not label or belief[label] < SURE:
            continue
        # parts of one number stand side by side; two that are long enough by themselves are two numbers
        if before == (at - 1, label) and not text[added[-1][2] : start].strip(" ()") and not (_ending(text[slice(*tokens[at - 1])]) and _ending(text[start:end])):
            added[-1] = (label - 1, added[-1][1], end)
        else:
            added.append((label - 1, start, end))
        before = (at, label)
    return added


def _factor_counts(text: str) -> Iterator[tuple[str, str, int]]:
    """What one text adds to the counts: factor, its key, and the label or pair of labels."""
    tokens = _tokens(text)
    labels = _token_labels(tokens, pattern_spans(text)) if tokens else []
    alike = _skip_links(text, tokens)
    found = {first for first, later in alike if labels[first] or labels[later]}
    unlabelled = {at for link in alike if link[0] in found for at in link if not labels[at]}
    for at, (start, end) in enumerate(tokens):
        if at not in unlabelled:
            yield "shape", _shape(text[start:end]), labels[at]
    for kind, links in (("next", _neighbours(tokens)), ("alike", alike)):
        for a, b in links:
            if a not in unlabelled and b not in unlabelled:
                yield "pair", kind, labels[a] * len(LABELS) + labels[b]


def train_field(docs: DataFrame) -> SkipChainField:
    """Count all factors over every text. Only the counts, whose number is bounded by that of shapes, are collected."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts = Counter(key for text in frame["text"] for key in _factor_counts(text))
            yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["factor", "key", "cell", "n"])

    counted = docs.where("text is not null").select("text").mapInPandas(batches, "factor string, key string, cell int, n long")
    counts: dict[tuple[str, str], np.ndarray] = defaultdict(lambda: np.zeros(len(LABELS) ** 2))
    for row in counted.groupBy("factor", "key", "cell").agg(F.sum("n").alias("n")).collect():
        counts[row["factor"], row["key"]][row["cell"]] = row["n"]
    return SkipChainField(counts)


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and the arrays ``base`` and ``spans`` of ``kind:start:end``, in code points.

    ``base`` holds the patterns' matches; ``spans`` also those that the random
    field adds. Null and empty texts have none. Every row is judged by its own text, so
    rows that repeat an id each get theirs.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    field = train_field(rows)

    @F.pandas_udf("base array<string>, spans array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            base, failed = checked_spans(text or "")
            spans = sorted(base + field_spans(text or "", base, failed, field))
            found.append([[f"{KINDS[kind]}:{start}:{end}" for kind, start, end in part] for part in (base, spans)])
        return pd.DataFrame(found, columns=["base", "spans"])

    return rows.withColumn("_found", find("text")).select("doc_id", "_found.base", "_found.spans")


def _is_kind(kind: str):
    return lambda span: span.startswith(f"{kind}:")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' matches, and all spans."""
    counts = [F.size(F.filter("base", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    found = personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))
