"""Packing tokenised documents into sequences of fixed capacity, by linear grouping.

Documents are tokenised once and only their lengths decide the packing, so the
plan is made from a table of at most ``capacity`` counts, however many documents
there are:

1. Long pieces are sorted and cut into groups of equal size; within a group all
   count as its longest. A linear program over combinations of these few sizes
   (column generation, priced by a knapsack) gives how often to use each one.
2. The actual pieces take the places of their group, longest first.
3. Everything left goes, longest first, where it leaves the least room.

Which pieces count as long is tried at several shares of the capacity, and the
plan with the fewest sequences is used.

The plan is a list of runs: the pieces of one length ranked from x to y go to
the sequences from s on, at one offset. Ranks are numbered per length and scan
partition, so no length, however frequent, is numbered in one task.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

# How the byte-level BPE vocabulary cuts a text before merging, and its one special token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
SEPARATOR_ID = 0
# Runs of white space, or of other characters, that may be too long for the fast tokenizer.
LONG_RUN = 20_000
RUNS = re.compile(r"\s+|\S+")
# Where long pieces begin, as shares of the capacity; each is tried on the table of lengths.
LARGE_SHARES = (1 / 4, 1 / 3, 0.49)
SIZE_GROUPS = 40
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def byte_bpe(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose merge ranks lie in ``folder``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class ByteBpe:
    """Token ids of texts by the byte-level BPE vocabulary in ``folder``.

    ``tiktoken`` is many times faster than ``tokenizers`` with the same ids, but cannot
    cut texts with very long runs of white space; texts with long runs go to the latter.
    """

    def __init__(self, folder: str):
        self.folder, self.fast = folder, byte_bpe(folder)

    @functools.cached_property
    def thorough(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def ids(self, text: str) -> list[int]:
        if len(text) >= LONG_RUN and any(run.end() - run.start() >= LONG_RUN for run in RUNS.finditer(text)):
            return self.thorough.encode(text, add_special_tokens=False).ids
        return self.fast.encode(text, allowed_special="all")


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; of a cut document only the first may be short."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def token_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str) -> DataFrame:
    """Each document's token ids (little-endian 32-bit), ended by id 0, in pieces of at most ``capacity``.

    A null text is an empty document: its one piece holds the end only.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteBpe(tokenizer_dir)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.array([*tokenizer.ids(text or ""), SEPARATOR_ID], dtype="<u4")
                rows += [
                    (doc_id, number, start, length, ids[start : start + length].tobytes())
                    for number, (start, length) in enumerate(piece_bounds(len(ids), capacity))
                ]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(batches, PIECE_SCHEMA)


def _fullest(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the taken values sum highest within ``capacity``."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        gains = best[room - sizes[fits]] + values[fits]
        top = int(np.argmax(gains))
        if gains[top] > best[room - 1] + 1e-12:
            best[room], last[room] = gains[top], fits[top]
        else:
            best[room] = best[room - 1]
    taken, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            taken[last[room]] += 1
            room -= sizes[last[room]]
    return taken


def combinations_for(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes (one per column) and how often to use each to meet the demand with fewest sequences."""
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * len(sizes)):
        uses = np.linalg.solve(columns, demand)
        prices = np.linalg.solve(columns.T, np.ones(len(sizes)))
        entering = _fullest(prices, sizes, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        change = np.linalg.solve(columns, entering)
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        columns[:, int(np.argmin(ratios))] = entering
    return columns, np.maximum(np.linalg.solve(columns, demand), 0)


class PackingPlan:
    """Places for all pieces of a table of lengths, as runs ``(length, rank, count, sequence, offset)``."""

    def __init__(self, counts: dict[int, int], capacity: int, large_share: float):
        self.capacity = capacity
        self.large = capacity * large_share
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.left = dict(counts)
        self.rank = dict.fromkeys(counts, 0)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._place_large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length)

    def _put(self, length: int, count: int, sequence: int, used: int) -> None:
        self.runs.append((length, self.rank[length], count, sequence, used))
        self.rank[length] += count
        self.left[length] -= count

    def _place_large(self) -> None:
        large = [n for n in sorted(self.left, reverse=True) if self.large < n < self.capacity]
        total = sum(self.left[n] for n in large)
        if not total:
            return
        groups: dict[int, list[int]] = defaultdict(list)
        seen = 0
        for length in large:
            groups[seen * SIZE_GROUPS // total].append(length)
            seen += self.left[length]
        members = list(groups.values())
        sizes = np.array([group[0] for group in members])
        demand = np.array([sum(self.left[n] for n in group) for group in members], dtype=float)
        columns, uses = combinations_for(sizes, demand, self.capacity)
        for column, use in zip(columns.T, uses):
            self._fill([members[g] for g in np.flatnonzero(column) for _ in range(int(column[g]))], int(use + 1e-9))

    def _fill(self, places: list[list[int]], count: int) -> None:
        """Open ``count`` sequences and give each of them one piece for every place."""
        parts = [(self.sequences, count, 0)] if count else []
        self.sequences += count
        for group in places:
            after = []
            for sequence, number, used in parts:
                for length in group:
                    taken = min(number, self.left[length])
                    if taken:
                        self._put(length, taken, sequence, used)
                        after.append((sequence, taken, used + length))
                        sequence, number = sequence + taken, number - taken
                if number:
                    after.append((sequence, number, used))
            parts = after
        for sequence, number, used in parts:
            self.open[self.capacity - used].append((sequence, number))

    def _best_fit(self, length: int) -> None:
        while self.left[length]:
            room = min((room for room, parts in self.open.items() if parts and room >= length), default=None)
            if room is None:
                each = self.capacity // length
                full, rest = divmod(self.left[length], each)
                self._fill([[length]] * each, full)
                self._fill([[length]] * rest, 1 if rest else 0)
                return
            sequence, number = self.open[room].pop()
            taken = min(number, self.left[length])
            self._put(length, taken, sequence, self.capacity - room)
            self.open[room - length].append((sequence, taken))
            if taken < number:
                self.open[room].append((sequence + taken, number - taken))


def shortest_plan(counts: dict[int, int], capacity: int) -> PackingPlan:
    """The plan with the fewest sequences over all ``LARGE_SHARES``."""
    return min((PackingPlan(counts, capacity, share) for share in LARGE_SHARES), key=lambda plan: plan.sequences)


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces``, all columns, with ``sequence_id`` and the ``offset`` in that sequence.

    ``length`` is from 1 to ``capacity``. The pieces are first written to the
    session's shared folder, so their lengths are counted and placed from the
    same rows. An empty table stays empty.
    """
    spark = pieces.sparkSession
    path = fresh_folder(spark, "token-pieces")
    pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}).write.parquet(path)
    stored = spark.read.parquet(path)
    counts = stored.groupBy("length", "_part").count().persist()
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(shortest_plan(by_length, capacity).runs), dtype=np.int64).reshape(-1, 5)
    run_keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(run_keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 3] + rank.to_numpy() - runs[run, 1], "offset": runs[run, 4]})

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")) - 1
    return (
        stored.withColumn("_within", within)
        .join(before, ["length", "_part"])
        .withColumn("_place", place("length", F.col("_before") + F.col("_within")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def packed_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Token pieces of ``docs`` with their ids and places. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return packed(token_pieces(docs, capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"]), capacity)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), 2048, os.environ["TOKENIZER_DIR"])
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 2048)
