"""Column expressions for text: tokens, character classes and path patterns.

Tokens follow the JVM's ``String.split(" ")``: lines are cut at every space
(U+0020) only; trailing empty pieces are dropped while leading and inner ones
are kept; an empty line gives one empty token and a line of only spaces gives
none. Tabs and other white space never cut.

Character classes are Unicode general categories, counted in code points:
non-space characters are those outside ``Z`` (so tabs count), digits are
``Nd`` and letters ``L``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .retail import col_

SPACE_SEPARATORS = r"\p{Z}"
DECIMAL_DIGIT = r"\p{Nd}"


def tokens(line: str | Column = "line") -> Column:
    """array<string> of the line's tokens, with the JVM split semantics above."""
    line = col_(line)
    trimmed = F.rtrim(line)  # strips trailing U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def non_space_chars(line: str | Column = "line") -> Column:
    """Number of code points outside Unicode category Z."""
    return F.length(F.regexp_replace(col_(line), SPACE_SEPARATORS, "")).cast("long")


def digit_count(line: str | Column = "line") -> Column:
    """Number of code points in Unicode category Nd (no per-line array is built)."""
    line = col_(line)
    return (F.length(line) - F.length(F.regexp_replace(line, DECIMAL_DIGIT, ""))).cast("long")


def is_five_char_word(token: Column, excluded: tuple[str, ...] = ("DisCo",), length: int = 5) -> Column:
    """A token of ``length`` code points whose first and last are letters and
    which is not one of the ``excluded`` words (compared case-sensitively)."""
    middle = max(length - 2, 0)
    shape = rf"(?s)^\p{{L}}.{{{middle}}}\p{{L}}$" if length >= 2 else r"^\p{L}$"
    cond = (F.length(token) == length) & token.rlike(shape)
    if excluded:
        cond = cond & ~token.isin(list(excluded))
    return cond


def bare_words(line: str | Column = "line") -> Column:
    """array<string> of the line's words: cut at spaces, lower-cased, without whatever
    stands before the first and after the last letter or digit; pieces with neither are dropped."""
    edges = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"
    words = F.transform(F.split(col_(line), " "), lambda piece: F.lower(F.regexp_replace(piece, edges, "")))
    return F.filter(words, lambda word: word != "")


def glob_regex(pattern: str) -> str:
    """Anchored regex for a path glob: ``*`` is any run without ``/``, ``?`` one such character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def literal_prefix(pattern: str) -> str:
    """The part of a glob before its first wildcard."""
    cut = min((i for i in (pattern.find("*"), pattern.find("?")) if i >= 0), default=len(pattern))
    return pattern[:cut]


def path_matches(path: str | Column, pattern: str) -> Column:
    """True where ``path`` matches the glob ``pattern`` as a whole.

    The glob's literal prefix (e.g. ``articles/``) is tested first with
    ``startswith``, which Parquet scans can evaluate on statistics.
    """
    p = col_(path)
    cond = p.rlike(glob_regex(pattern))
    prefix = literal_prefix(pattern)
    return p.startswith(prefix) & cond if prefix else cond
