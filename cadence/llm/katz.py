"""An n-gram language model with Katz backoff, counted and evaluated on packed tables.

A word's probability is that of the longest n-gram ending in it that was learned.
Each longer history that was learned, but never with this word after it, adds its
backoff weight. Good-Turing discounts lower the counts of n-grams of every size.
What a history loses that way goes to the words never seen after it, in proportion
to their probability after the history without its first word, with a weight that
makes the history's distribution sum to one. What single words lose is the
probability of unknown words, taken as one word. A text is preceded and closed by
one and the same mark, and no history reaches back beyond it.

Texts are cut into groups and stored as word numbers. No row stands for one word:

1. A group sends its different n-grams of every size, with their counts in the texts
   to learn from, to the hash range each belongs to, and gets back the counts
   over the whole corpus. Of the groups that hold an n-gram, one is told to stand for it.
2. With these the groups score every n-gram that was learned. For the others they
   ask the range of the history for its backoff weight, which is summed there
   from what the groups standing for the history's n-grams send. Only held-out texts
   can ask, so nothing is sent for histories that occur in none of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import encoded, mixed, word_hashes
from cadence.session import fresh_folder
from cadence.sources.tables import read_table

DISCOUNTED = 5
# What a count above DISCOUNTED loses, so that every history leaves something for unseen words.
RESERVED = 0.5
# How fast, at least, the number of n-grams falls with their count, as a power of it.
LEAST_FALL = -1.2
GROUP_BYTES = 10 << 20
RANGES_PER_PARTITION = 4
# The hash of the mark around texts, and the id that stands for a missing one.
MARK = np.uint64(1)
NO_ID = -(2**63)

GROUP_SCHEMA = "group long, docs binary, lengths binary, learned binary, words binary, tokens binary"
COUNT_SCHEMA = "size int, range int, group long, keys binary, counts binary"
ANSWER_SCHEMA = "size int, range int, group long, counts binary, times array<long>"
HISTORY_SCHEMA = "range int, group long, histories binary, taken binary, followed binary, asked binary, askers binary, scored binary"
WEIGHT_SCHEMA = "group long, docs binary, weights binary, scored binary"
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, score double"
SCORE = np.dtype([("doc_id", "i8"), ("n_tokens", "i8"), ("n_known", "i8"), ("base_score", "f8"), ("score", "f8")])


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers with their lowest bytes first, then all second bytes and so on, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8")[:, 0]


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Hashes in ascending order, as their differences, whose high bytes are mostly zero."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


def _press(values: np.ndarray) -> bytes:
    """Packed and compressed, for values that are not hashes."""
    return zlib.compress(_pack(values), 1)


def _unpress(data: bytes) -> np.ndarray:
    return _unpack(zlib.decompress(data))


def _press_repeated(values: np.ndarray) -> bytes:
    """Numbers of which many are equal, as the different ones and the place of each among them."""
    different, at = np.unique(values, return_inverse=True)
    return _press(np.concatenate([[len(different)], different.view(np.uint64), at.astype(np.uint64)]).astype(np.uint64))


def _unpress_repeated(data: bytes) -> np.ndarray:
    values = _unpress(data)
    size = int(values[0]) + 1
    return values[1:size].view(np.float64)[values[size:].astype(np.int64)]


def _ranges(keys: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """The parts of sorted hashes that fall into each of ``count`` equal ranges, empty ones left out."""
    edges = np.searchsorted(keys, np.array([(number << 64) // count for number in range(1, count)], dtype=np.uint64))
    starts, ends = [0, *edges.tolist()], [*edges.tolist(), len(keys)]
    return ((number, slice(start, end)) for number, (start, end) in enumerate(zip(starts, ends)) if end > start)


def _text_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows for ``GROUP_SCHEMA``, each of about ``GROUP_BYTES`` of text."""
    number = TaskContext.get().partitionId() << 32
    for frame in frames:
        texts = [text.lower() for text in encoded(frame["text"])]
        part = np.cumsum([len(text) for text in texts]) // GROUP_BYTES
        for at in np.unique(part):
            rows = np.flatnonzero(part == at)
            hashes, lengths = word_hashes(texts[rows[0] : rows[-1] + 1])
            words, tokens, times = np.unique(np.insert(hashes, np.cumsum(lengths), MARK), return_inverse=True, return_counts=True)
            # frequent words get small numbers
            order = np.argsort(-times, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            docs, learned = frame["doc_id"].to_numpy(np.int64)[rows], frame["learned"].to_numpy(bool)[rows]
            values = (number, _pack(docs), _pack(lengths + 1), _pack(learned), _pack(words[order]), _press(place[tokens]))
            yield pd.DataFrame([values], columns=["group", "docs", "lengths", "learned", "words", "tokens"])
            number += 1


class _Grams(NamedTuple):
    """A group's different n-grams of one size in hash order, and the number of the one ending at each token, or -1."""

    keys: np.ndarray
    at: np.ndarray


def _numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in order, and each one's place there; takes less memory than ``np.unique``."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    at = np.empty(len(hashes), dtype=np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], at


class _Group:
    """A stored group of texts: its different n-grams, and where they occur."""

    def __init__(self, row) -> None:
        self.docs, self.lengths = _unpack(row.docs).view(np.int64), _unpack(row.lengths).astype(np.int64)
        self.learned = np.repeat(_unpack(row.learned) > 0, self.lengths)
        self.tokens = _unpack(row.words)[_unpress(row.tokens).astype(np.int32)]

    def grams(self, order: int) -> Iterator[_Grams]:
        """Those of one word, of two and so on up to ``order``, one size at a time to save memory."""
        yield _Grams(*_numbered(self.tokens))
        hashes, inside = self.tokens, np.ones(len(self.tokens), dtype=bool)
        for size in range(2, order + 1):
            # every text ends with the mark, so the token before a text's first one is a mark too
            hashes = np.roll(hashes, 1)
            hashes *= np.uint64(3)
            hashes += self.tokens
            hashes = mixed(hashes)
            if size > 2:
                inside = np.roll(inside, 1)
                inside[np.cumsum(self.lengths) - self.lengths] = False
            at = np.full(len(hashes), -1, dtype=np.int32)
            # 56 bits tell n-grams apart well enough
            keys, at[inside] = _numbered(hashes[inside] & ~np.uint64(255))
            yield _Grams(keys, at)


def _learned_counts(ranges: int, order: int):
    """Each n-gram's count in the texts to learn from, doubled, plus one if it also occurs in others."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                group = _Group(row)
                for size, (keys, at) in enumerate(group.grams(order), 1):
                    counts = 2 * np.bincount(at[group.learned & (at >= 0)], minlength=len(keys))
                    counts[at[~group.learned & (at >= 0)]] |= 1
                    rows = [(size, number, row.group, _pack_sorted(keys[part]), _press(counts[part])) for number, part in _ranges(keys, ranges)]
                    yield pd.DataFrame(rows, columns=["size", "range", "group", "keys", "counts"])

    return batches


def _corpus_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Answers every group with the corpus counts of its keys, in the order they came.

    A count is multiplied by four; two is added where the group stands for the
    key, and one if the key occurs in held-out texts. The first row also has how
    many keys occur once, twice and so on up to ``DISCOUNTED + 1`` times, all
    occurrences and the number of different keys.
    """
    keys = [_unpack_sorted(data) for data in rows["keys"]]
    ends = np.cumsum([len(part) for part in keys])[:-1]
    known, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sent = np.concatenate([_unpress(data) for data in rows["counts"]]).astype(np.int64)
    counts, held_out = np.zeros(len(known), dtype=np.int64), np.zeros(len(known), dtype=np.int64)
    np.add.at(counts, at, sent >> 1)
    held_out[at[sent & 1 > 0]] = 1
    answers = (4 * counts + held_out)[at]
    answers[first[counts > 0]] += 2
    times = [*(int((counts == r).sum()) for r in range(1, DISCOUNTED + 2)), int(counts.sum()), int((counts > 0).sum())]
    return pd.DataFrame(
        {
            "size": rows["size"],
            "range": rows["range"],
            "group": rows["group"],
            "counts": [_press(part) for part in np.split(answers, ends)],
            "times": [times, *[None] * (len(rows) - 1)],
        }
    )


def good_turing(times: list[int]) -> np.ndarray:
    """What counts of 0 to ``DISCOUNTED`` lose, from how many entries occur once, twice and so on.

    Those numbers are first smoothed by a straight line through their logarithms. If it falls
    steeply enough for counts to shrink, all discounts are valid and grow with the count;
    a flatter line, or one through fewer than two points, is taken as ``LEAST_FALL``.
    """
    counts = np.arange(1, DISCOUNTED + 2)
    some = np.array(times[: DISCOUNTED + 1]) > 0
    fall = LEAST_FALL
    if some.sum() > 1:
        fall = min(np.polyfit(np.log(counts[some]), np.log(np.array(times[: DISCOUNTED + 1])[some]), 1)[0], LEAST_FALL)
    # With n(r) = r ** fall, the adjusted count (r + 1) n(r + 1) / n(r) is r times this.
    kept = (1 + 1 / counts[:-1]) ** (fall + 1)
    common = float(DISCOUNTED + 1) ** (fall + 1)
    return np.array([0.0, *counts[:-1] * (1 - (kept - common) / (1 - common))])


def _lost(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, discounts[np.minimum(counts, DISCOUNTED)], RESERVED)


def _answered(answers: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A group's counts in key order, which keys it stands for, and which occur in held-out texts."""
    rows = answers[answers["size"] == size].sort_values("range")
    found = np.concatenate([np.zeros(0, dtype=np.int64), *(_unpress(data).astype(np.int64) for data in rows["counts"])])
    return found >> 2, found & 2 > 0, found & 1 > 0


def _group_scores(ranges: int, times: list[list[int]]):
    """Scores a group's learned n-grams, and prepares the backoff of the others, as rows for ``HISTORY_SCHEMA``.

    ``times`` has the sums of what ``_corpus_counts`` tells about all n-grams of each size.
    """
    discounts = [good_turing(of_size[: DISCOUNTED + 1]) for of_size in times]
    total, distinct = times[0][-2:]
    larger = distinct - sum(times[0][:DISCOUNTED])
    p_unknown = (discounts[0][1:] @ np.array(times[0][:DISCOUNTED]) + RESERVED * larger) / total if total else 1.0

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        group = _Group(next(rows.itertuples()))
        sizes = group.grams(len(times))
        shorter = next(sizes)
        c_shorter, _, held_out = _answered(answers, 1)
        # of each n-gram's last word after the others, still without the weights of the histories backed off from
        p_shorter = np.where(c_shorter > 0, (c_shorter - _lost(c_shorter, discounts[0])) / max(total, 1), p_unknown)

        owner = np.repeat(np.arange(len(group.docs), dtype=np.int32), group.lengths)
        scored = np.zeros(len(group.docs), dtype=SCORE)
        scored["doc_id"], scored["n_tokens"] = group.docs, group.lengths
        scored["n_known"] = np.bincount(owner, c_shorter[shorter.at] > 0, len(group.docs))
        scored["base_score"] = np.bincount(owner, np.log10((c_shorter + 1) / (total + distinct + 1))[shorter.at], len(group.docs))
        log_p = np.log10(p_shorter)[shorter.at]

        found = []

        def longer(size: int, grams: _Grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Adds what n-grams of one more word tell; its own function so that its arrays are freed before the next size."""
            counts, stands, also_held_out = _answered(answers, size)
            ends = np.flatnonzero(grams.at >= 0).astype(np.int32)
            end = np.empty(len(grams.keys), dtype=np.int32)
            end[grams.at[ends]] = ends
            history, rest = shorter.at[end - 1], shorter.at[end]
            seen = counts > 0
            lost = _lost(counts, discounts[size - 1])
            taken = np.bincount(history[stands], lost[stands], len(shorter.keys))
            followed = np.bincount(history[stands], p_shorter[rest[stands]], len(shorter.keys))
            p = np.subtract(counts, lost, out=lost)
            # a history is followed by something each time it occurs
            p /= np.maximum(c_shorter[history], 1)
            p[~seen] = p_shorter[rest[~seen]]
            log_p[ends] = np.log10(p)[grams.at[ends]]

            asks = ends[(~seen & (c_shorter[history] > 0))[grams.at[ends]]]
            asks = asks[np.argsort(shorter.at[asks - 1], kind="stable")]
            asked = shorter.at[asks - 1]
            used = (taken > 0) & held_out
            used[asked] = True
            used = np.flatnonzero(used)
            for number, part in _ranges(shorter.keys[used], ranges):
                own = used[part]
                mine = slice(*np.searchsorted(asked, [own[0], own[-1] + 1]))
                # the weight also needs how often the history occurs
                sums = [_press_repeated(values) for values in (taken[own] / c_shorter[own], followed[own])]
                askers = owner[asks[mine]]
                found.append((number, rows["group"].iloc[0], _pack_sorted(shorter.keys[own]), *sums, _press(np.searchsorted(own, asked[mine])), _press(askers), b""))
            return counts, p, also_held_out

        for size, grams in enumerate(sizes, 2):
            c_shorter, p_shorter, held_out = longer(size, grams)
            shorter = grams

        scored["score"] = np.bincount(owner, log_p, len(group.docs))
        nothing = np.zeros(0)
        found.append((int(rows["group"].iloc[0] % ranges), rows["group"].iloc[0], b"", *[_press_repeated(nothing)] * 2, *[_press(nothing)] * 2, scored.tobytes()))
        return pd.DataFrame(found, columns=["range", "group", "histories", "taken", "followed", "asked", "askers", "scored"])

    return score


def _backoff_weights(rows: pd.DataFrame) -> pd.DataFrame:
    """Answers every group with the log weights of the backoffs it asked for here, summed by document."""
    keys = [_unpack_sorted(data) for data in rows["histories"]]
    starts = np.cumsum([0, *map(len, keys)])
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    taken = np.bincount(at, np.concatenate([_unpress_repeated(data) for data in rows["taken"]]), len(known))
    followed = np.bincount(at, np.concatenate([_unpress_repeated(data) for data in rows["followed"]]), len(known))
    answers = []
    for row, start in zip(rows.itertuples(), starts):
        asked = at[_unpress(row.asked).astype(np.int64) + start]
        docs, owner = np.unique(_unpress(row.askers), return_inverse=True)
        weights = np.bincount(owner, np.log10(taken[asked] / (1 - followed[asked])), len(docs))
        if len(docs) or row.scored:
            answers.append((row.group, _press(docs), weights.tobytes(), row.scored))
    return pd.DataFrame(answers, columns=["group", "docs", "weights", "scored"])


def _backed_off(rows: pd.DataFrame) -> pd.DataFrame:
    """A group's scores with the weights of all its backoffs added."""
    scored = np.frombuffer(b"".join(rows["scored"]), SCORE).copy()
    for row in rows.itertuples():
        scored["score"][_unpress(row.docs).astype(np.int64)] += np.frombuffer(row.weights)
    return pd.DataFrame(scored)


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def katz_scores(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Per document id: token counts, the add-one unigram score and the Katz score, as log10 probabilities.

    ``order`` is the number of words in the longest n-grams, so a word is judged by up to ``order - 1`` before it.
    Rows for which ``held_out``, an expression over ``doc_id``, is true or null are
    scored but not learned from. Null and empty texts consist of their end
    alone; rows that repeat an id, or have none, are scored as one document.
    """
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    learned = F.coalesce(~held_out, F.lit(False)).alias("learned")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", learned)
    groups = _stored(texts.mapInPandas(_text_groups, GROUP_SCHEMA), "numbered-texts")
    counts = groups.mapInPandas(_learned_counts(ranges, order), COUNT_SCHEMA)
    answers = _stored(counts.groupBy("size", "range").applyInPandas(_corpus_counts, ANSWER_SCHEMA), "ngram-counts")

    sums = F.array(*(F.sum(F.col("times")[at]) for at in range(DISCOUNTED + 3)))
    found = dict(answers.groupBy("size").agg(sums).collect())
    times = [found.get(size, [0] * (DISCOUNTED + 3)) for size in range(1, order + 1)]
    histories = groups.groupBy("group").cogroup(answers.groupBy("group")).applyInPandas(_group_scores(ranges, times), HISTORY_SCHEMA)
    return (
        histories.groupBy("range")
        .applyInPandas(_backoff_weights, WEIGHT_SCHEMA)
        .groupBy("group")
        .applyInPandas(_backed_off, SCORE_SCHEMA)
        .groupBy(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"))
        .agg(*(F.sum(name).alias(name) for name in SCORE.names[1:]))
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(times[0][-2]).cast("long").alias("train_tokens"), "base_score", "score")
    )


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a Katz model learned from six sevenths of them."""
    return katz_scores(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
