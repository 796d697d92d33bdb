"""Groups rare spellings with the frequent word they differ from by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Such words agree in their first or their second half, so only words that share a half
are compared. Within such a group the vocabulary is held as bits: for every
position and letter, the set of words with that letter there. Reading a word from left to
right keeps four sets of the others: those equal so far, and those with one letter
replaced, one more or one less. For a word with one letter more or less, the sets of the
next or previous position are used from there on. Each step handles 64 words at once.

A word's form is the near word that occurs most often, if it is much more frequent than
the word. Following the forms from word to word leads to its root.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import fresh_folder

LETTERS = r"[a-zÀ-ÿ]"
# Words of a group compared in one task; larger groups are cut into parts, and each word meets every part.
PART_WORDS = 16_384
# Halves longer than this are so rare that a group needs no company in its task.
LONG_HALF = 32
PAIRS_AT_ONCE = 1 << 18
NEAR_SCHEMA = "word string, n long, n_near long, form string, form_n long"


def vocabulary(docs: DataFrame, min_length: int = 6, min_count: int = 5, text_column: str = "text") -> DataFrame:
    """``word, n``: runs of letters with A-Z lower-cased, of at least ``min_length`` letters and ``min_count`` occurrences.

    Letters are A-Z and the characters from U+00C0 to U+00FF. A null text has no words.
    """
    run = re.compile(f"{LETTERS}{{{min_length},}}")

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: Counter[str] = Counter()
            for text in frame["text"].dropna():
                found.update(run.findall(text.encode().lower().decode()))
            yield pd.DataFrame(found.items(), columns=["word", "n"])

    words = docs.select(F.col(text_column).alias("text")).mapInPandas(counts, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _sharing_a_half(words: DataFrame) -> DataFrame:
    """Each word once for every group it belongs to, with the task it goes to as ``bucket``.

    A group has a size, a side and a half: words of ``size`` or ``size + 1`` letters that
    agree in the first ``size div 2`` letters, or in the last of the rest. Near words always
    share one, where ``size`` is the shorter one's length.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size")).withColumn("head", F.floor(F.col("size") / 2).cast("int"))
    first, last = F.expr("left(word, head)"), F.expr("right(word, size - head)")
    halves = sized.select("word", "n", "size", "head", F.xxhash64(first).alias("first"), F.explode(F.array(F.lit(False), F.lit(True))).alias("by_end")).withColumn(
        "group", F.xxhash64("size", "by_end", F.when(F.col("by_end"), last).otherwise(first))
    )
    large = halves.groupBy("group").count().where(F.col("count") > PART_WORDS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_WORDS), F.lit(1)).cast("int")
    rows = (
        halves.join(large, "group", "left")
        .withColumn("parts", parts)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("indexed", F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part"))
    )
    return rows.select("word", "n", "size", "first", "by_end", "group", "part", "indexed", (F.col("head") > LONG_HALF).alias("long"))


class _Letters:
    """For every position and letter that occur together, the words with that letter there as bits."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.blocks = len(lengths) // 64 + 1
        word = np.repeat(np.arange(len(lengths)), lengths)
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        keys = at << 21 | codes[np.repeat(starts, lengths) + at]
        self.keys, row = np.unique(keys, return_inverse=True)
        # the last row is empty, for letters that no word has at a position
        self.bits = np.zeros((len(self.keys) + 1, self.blocks), dtype=np.uint64)
        np.bitwise_or.at(self.bits, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))

    def rows(self, position: int, letters: np.ndarray) -> np.ndarray:
        """Where the bits of each letter at ``position`` are."""
        keys = position << 21 | letters
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[np.minimum(found, len(self.keys) - 1)] == keys, found, len(self.keys))


def _range_bits(block: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bits of ``block`` that stand for words from ``start`` up to ``end``."""
    low, high = np.clip(start - 64 * block, 0, 64), np.clip(end - 64 * block, 0, 64)
    ones = np.uint64(2**64 - 1)
    below = lambda count: np.where(count == 64, ones, (np.uint64(1) << (count % 64).astype(np.uint64)) - np.uint64(1))
    return below(high) & ~below(low)


def _one_letter_apart(words: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers of near words in the same group, the second one indexed.

    The rows are ordered by ``group``, with those to be indexed first in each.
    """
    codes = np.frombuffer("".join(words["word"]).encode("utf-32-le"), "<u4").astype(np.int64)
    lengths = words["word"].str.len().to_numpy(np.int64)
    starts = np.cumsum(lengths) - lengths
    indexed = np.flatnonzero(words["indexed"])
    letters = _Letters(codes, starts[indexed], lengths[indexed])
    # groups as ranges of the indexed words
    groups = words["group"].to_numpy()
    first, last = np.searchsorted(groups[indexed], groups, "left"), np.searchsorted(groups[indexed], groups, "right")
    blocks = np.where(last > first, (last - 1 >> 6) - (first >> 6) + 1, 0)

    for length in np.unique(lengths):
        asking = np.flatnonzero((lengths == length) & (blocks > 0))
        turn = np.cumsum(blocks[asking]) // PAIRS_AT_ONCE
        for own in np.split(asking, np.flatnonzero(np.diff(turn)) + 1):
            query = np.repeat(np.arange(len(own)), blocks[own])
            block = np.arange(len(query)) - np.repeat(np.cumsum(blocks[own]) - blocks[own], blocks[own]) + (first[own] >> 6)[query]
            equal = _range_bits(block, first[own][query], last[own][query])
            replaced, more, less = np.zeros_like(equal), equal.copy(), np.zeros_like(equal)
            for at in range(length):
                letter = codes[starts[own] + at]
                here = letters.bits[letters.rows(at, letter)[query], block]
                less = (less & letters.bits[letters.rows(at - 1, letter)[query], block]) | equal if at else equal
                replaced = (replaced & here) | (equal & ~here)
                equal = equal & here
                more = (more & letters.bits[letters.rows(at + 1, letter)[query], block]) | equal
            for found, difference in ((replaced, 0), (more, 1), (less, -1)):
                some = np.flatnonzero(found)
                at, bit = np.nonzero(np.unpackbits(found[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                left, right = own[query[some[at]]], indexed[block[some[at]] * 64 + bit]
                right_size = lengths[right] == length + difference
                yield left[right_size], right[right_size]


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word has in the groups of one bucket, and which of them occurs most often."""
    rows = rows.sort_values(["group", "part", "indexed"], ascending=[True, True, False], kind="stable").reset_index(drop=True)
    # parts of one group are compared apart
    rows["group"] = (rows["group"].diff().ne(0) | rows["part"].diff().ne(0)).cumsum()
    pairs = list(_one_letter_apart(rows))
    left, right = (np.concatenate([pair[side] for pair in pairs] or [np.zeros(0, dtype=np.int64)]) for side in (0, 1))
    # a pair counts in the group of its shorter word's length, and by its end only if the beginnings differ
    longer, first, by_end = (rows["word"].str.len() > rows["size"]).to_numpy(), rows["first"].to_numpy(), rows["by_end"].to_numpy()
    counts = ~(longer[left] & longer[right]) & ~(by_end[left] & (first[left] == first[right]))
    left, right = left[counts], right[counts]

    by_rank = rows.sort_values(["n", "word"], ascending=[False, True]).index.to_numpy()
    rank = np.empty(len(rows), dtype=np.int64)
    rank[by_rank] = np.arange(len(rows))
    best = np.full(len(rows), len(rows))
    np.minimum.at(best, left, rank[right])
    found = best < len(rows)
    at = by_rank[np.minimum(best, len(rows) - 1)]
    rows["n_near"] = np.bincount(left, minlength=len(rows))
    rows["form"] = np.where(found, rows["word"].to_numpy()[at], None)
    rows["form_n"] = pd.Series(np.where(found, rows["n"].to_numpy()[at], 0)).astype("Int64").where(found)
    # every word is told once even if it has no near word
    return rows.loc[found | ~(longer | by_end) & (rows["part"] == 0), ["word", "n", "n_near", "form", "form_n"]]


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, form, form_n`` for a table of different words and their counts.

    ``form`` is the near word with the largest ``n``, a tie going to the first in
    code-point order; it is null for a word that has none. ``words`` is read several times.
    """
    buckets = max(1, math.ceil(4 * words.count() / PART_WORDS))
    alone = F.xxhash64("group", "part")
    rows = _sharing_a_half(words).withColumn("bucket", F.when(F.col("long"), alone).otherwise(F.pmod(alone, F.lit(buckets)))).drop("long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    return (
        rows.groupBy("bucket")
        .applyInPandas(_near_words, NEAR_SCHEMA)
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def spelling_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for a table of different words and their counts ``n``.

    ``form`` is the commonest near word if it occurs at least ``ratio`` times as often
    as the word, else null. ``root`` is where following the forms ends, the
    word itself if it has none. An empty table gives an empty result.
    """
    is_form = F.col("form_n") >= ratio * F.col("n")
    found = _stored(near_words(words).withColumns({name: F.when(is_form, F.col(name)) for name in ("form", "form_n")}), "near-words")
    links = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every link, which bounds a chain; each round doubles the links followed.
    least, most = found.agg(F.min("n"), F.max("n")).first()
    followed = 1
    while least and least * ratio ** (followed + 1) <= most:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = _stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        followed *= 2
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``spelling_groups`` of all words in the texts of ``docs``."""
    return spelling_groups(_stored(vocabulary(docs, min_length, min_count), "vocabulary"), ratio)
