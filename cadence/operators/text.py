"""Corpus statistics and word counts over a table of text lines (column ``line``).

Tokens, character classes and the five-character word test are defined in
``cadence.functions.text``. Word counting is a grouped count, so hot words are
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import bare_words, digit_count, is_five_char_word, non_space_chars, path_matches, tokens
from .relational import top_k, top_k_per_group, top_k_ranked

# Tokens left out of the five-character words by default (compared case-sensitively).
DEFAULT_EXCLUDED = ("DisCo",)


def matching_paths(lines: DataFrame, pattern: str, path_col: str = "path") -> DataFrame:
    """The lines whose file path matches the glob ``pattern`` (``*`` stays within a folder)."""
    return lines.where(path_matches(path_col, pattern))


def token_rows(lines: DataFrame) -> DataFrame:
    """``path, line_no, position, token``: one row per token, position from 1."""
    exploded = lines.select("path", "line_no", F.posexplode(tokens("line")).alias("pos", "token"))
    return exploded.select("path", "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token")


def word_counts(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``word, count`` for every distinct token, case-sensitive; counts sum to the token total."""
    words = lines.select(F.explode(tokens("line")).alias("word"))
    if drop_empty:
        words = words.where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def five_char_words(words: Column, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> Column:
    """array of the lower-cased five-character words among a line's tokens."""
    kept = F.filter(words, lambda t: is_five_char_word(t, tuple(excluded)))
    return F.transform(kept, F.lower)


def five_char_word_counts(lines: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """``word, count`` of the lower-cased five-character words."""
    words = lines.select(F.explode(five_char_words(tokens("line"), excluded)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent non-empty tokens; ties to the first word."""
    counts = word_counts(lines, drop_empty=True)
    ranked = top_k_ranked(counts, [F.desc("count"), F.asc("word")], k)
    return ranked.select("rank", "word", "count")


def line_measures() -> dict:
    """Aggregates shared by the corpus-wide and per-file statistics."""
    return {
        "lines": F.count(F.lit(1)),
        "words": F.sum(F.size(tokens("line"))).cast("long"),
        "non_space_chars": F.sum(non_space_chars("line")).cast("long"),
        "digits": F.sum(digit_count("line")).cast("long"),
    }


def statistics_by_file(lines: DataFrame) -> DataFrame:
    """``path, lines, words, non_space_chars, digits`` for every file."""
    return lines.groupBy("path").agg(*[agg.alias(name) for name, agg in line_measures().items()])


def corpus_statistics(lines: DataFrame, excluded: Sequence[str] = DEFAULT_EXCLUDED) -> DataFrame:
    """One row: line, word, non-space character, digit and five-character word counts,
    and the commonest five-character word (lower-cased) with its count.

    Computed with one shuffle: lines are exploded into their five-character
    words (a line without one keeps a single row with a null word), the line
    measures ride along on the first row of each line only, everything is
    summed per word, and a final global aggregate adds up the per-word rows and
    picks the commonest word (ties to the first by code point).
    """
    per_line = lines.select("line", tokens("line").alias("tokens")).select(
        F.size("tokens").alias("n_words"),
        non_space_chars("line").alias("n_chars"),
        digit_count("line").alias("n_digits"),
        F.posexplode_outer(five_char_words(F.col("tokens"), excluded)).alias("pos", "word"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)

    def once(c: str):
        return F.sum(F.when(first, F.col(c)).otherwise(F.lit(0)))

    per_word = per_line.groupBy("word").agg(
        F.sum(F.when(first, F.lit(1)).otherwise(F.lit(0))).alias("lines"),
        once("n_words").alias("words"),
        once("n_chars").alias("non_space_chars"),
        once("n_digits").alias("digits"),
        F.count("word").alias("count"),
    )
    ranked_word = F.min_by("word", F.struct(-F.col("count"), F.col("word")))
    return per_word.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum("non_space_chars"), F.lit(0)).cast("long").alias("non_space_chars"),
        F.coalesce(F.sum("digits"), F.lit(0)).cast("long").alias("digits"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("five_char_words"),
        F.when(F.max("count") > 0, ranked_word).alias("top_five_char_word"),
        F.coalesce(F.max("count"), F.lit(0)).cast("long").alias("top_five_char_word_count"),
    )


def distinctive_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """``path, rank, word, count, score``: the ``k`` words that best set each file apart from the others.

    A word scores its occurrences in the file times ``ln(files / files with the word)``,
    rounded to 6 decimals, so a word of every file scores 0. Ties go to the word that sorts
    first. Words ignore case and surrounding punctuation.

    Occurrences are counted per file before anything else is done, so a word common to
    all files has one row per file when its files are counted.
    """
    files = lines.select(F.count_distinct("path")).scalar()
    counts = lines.select("path", F.explode(bare_words("line")).alias("word")).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    score = F.round(F.col("count") * F.log(files / F.col("files")), 6)
    scored = counts.join(spread, "word").select("path", "word", "count", score.alias("score"))
    return top_k_per_group(scored, ["path"], [F.desc("score"), F.asc("word")], k).select("path", "rank", "word", "count", "score")


def head_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in (path, line_no) order, exactly as stored."""
    return top_k(lines.select("path", "line_no", "line"), [F.asc("path"), F.asc("line_no")], n)


def approx_vocabulary(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct non-empty tokens (HyperLogLog++)."""
    words = lines.select(F.explode(tokens("line")).alias("word")).where(F.col("word") != "")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_tokens"))
