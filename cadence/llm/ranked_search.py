"""Ranked search for texts over an inverted index, without scoring every document.

``build_index`` cuts the documents into shards. A shard's row holds, for every term
in it, the documents with that term in id order and how often each has it.

``search`` ranks all documents for a set of queries. In each shard a query starts with
one interval of documents, the whole shard. The best score that any document of an
interval can have is bounded by the sum, over the query's terms, of the term's largest
impact there, which a sparse table over its posting list gives in two look-ups. The
intervals with the highest bounds go first: each is split at the document where the
term that adds most to the bound has its largest impact, and that document is scored
exactly. A shard is done when no interval can hold a document that belongs among its
best. The shards' best documents are then ranked together.

The score is integer arithmetic over whole-corpus statistics, so it does not depend on
how the documents are divided. With ``N`` documents that have terms, ``L`` terms in them
and ``df`` documents holding a term, its weight is ``floor(1000 ln((2N+2) / (2df+1)))``,
and ``tf`` occurrences in a document of ``n`` terms add the weight times
``10**9 tf div (1000 tf + 20 m)``, where ``m = 100 - 50 + 50 n N div L``.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import encoded, word_hashes
from cadence.operators.relational import top_k_per_group
from cadence.session import fresh_folder
from cadence.sources.tables import read_table

SHARD_BYTES = 8 << 20
# Distinct query terms looked up in one pass over the index.
BLOCK_TERMS = 200_000
# Intervals of a query that are split at once.
SPLIT_AT_ONCE = 64
LENGTH_SHARE = 50
INDEX_SCHEMA = "documents long, terms long, ids binary, lengths binary, keys binary, ends binary, postings binary, times binary"
HIT_SCHEMA = "query int, doc_id long, score long"
# Stands for a missing id, and sorts last.
NO_ID = 2**63 - 1

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def term_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """All terms of the texts in order as 64-bit hashes, and how many each text has; null has none."""
    return word_hashes([text.translate(TERM_BYTES) for text in encoded(texts)])


def _shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows for ``INDEX_SCHEMA``, each of about ``SHARD_BYTES`` of text."""
    for frame in frames:
        sizes = frame["text"].map(lambda text: len(text) if text else 0)
        for _, part in frame.groupby(sizes.cumsum() // SHARD_BYTES):
            part = part.assign(doc_id=[NO_ID if pd.isna(i) else int(i) for i in part["doc_id"]]).sort_values("doc_id", kind="stable")
            hashes, lengths = term_hashes(part["text"])
            owner = np.repeat(np.arange(len(part), dtype=np.int32), lengths)
            order = np.argsort(hashes, kind="stable")
            hashes, owner = hashes[order], owner[order]
            first = np.ones(len(hashes), dtype=bool)
            first[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(first)
            keys, starts = np.unique(hashes[at], return_index=True)
            yield pd.DataFrame(
                {
                    "documents": [int((lengths > 0).sum())],
                    "terms": [int(lengths.sum())],
                    "ids": [part["doc_id"].to_numpy(np.int64).tobytes()],
                    "lengths": [lengths.astype(np.int64).tobytes()],
                    "keys": [keys.tobytes()],
                    "ends": [np.append(starts[1:], len(at)).astype(np.int32).tobytes()],
                    "postings": [owner[at].tobytes()],
                    "times": [np.diff(at, append=len(hashes)).astype(np.int32).tobytes()],
                }
            )


def build_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write an index of all rows of ``docs`` to the new folder ``path``, one row per shard, and read it back."""
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts.mapInPandas(_shards, INDEX_SCHEMA).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


class _Postings(NamedTuple):
    """The posting lists of some terms in one shard, one after the other."""

    found: np.ndarray  # for each term asked for, its list or -1
    starts: np.ndarray
    docs: np.ndarray
    times: np.ndarray


def _postings(shard, terms: np.ndarray) -> _Postings:
    """The lists of ``terms``, which are sorted."""
    keys, ends = np.frombuffer(shard.keys, np.uint64), np.frombuffer(shard.ends, np.int32)
    known, of_term, of_key = np.intersect1d(terms, keys, assume_unique=True, return_indices=True)
    found = np.full(len(terms), -1)
    found[of_term] = np.arange(len(known))
    begins = np.where(of_key > 0, ends[of_key - 1], 0)
    sizes = ends[of_key] - begins
    starts = np.concatenate([[0], np.cumsum(sizes)])
    take = np.repeat(begins - starts[:-1], sizes) + np.arange(starts[-1])
    return _Postings(found, starts, np.frombuffer(shard.postings, np.int32)[take], np.frombuffer(shard.times, np.int32)[take])


def _document_frequencies(terms: np.ndarray):
    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame.itertuples():
                lists = _postings(shard, terms)
                yield pd.DataFrame({"term": np.flatnonzero(lists.found >= 0), "documents": np.diff(lists.starts)})

    return counts


class _ShardLists:
    """Posting lists with their impacts, and sparse tables for the largest impact between any two places of a list."""

    def __init__(self, shard, terms: np.ndarray, documents: int, all_terms: int):
        self.ids = np.frombuffer(shard.ids, np.int64)
        lists = _postings(shard, terms)
        self.found, self.starts, self.docs = lists.found, lists.starts, lists.docs.astype(np.int64)
        lengths = np.frombuffer(shard.lengths, np.int64)
        spread = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * documents // max(all_terms, 1)
        times = lists.times.astype(np.int64)
        self.impacts = 10**9 * times // (1000 * times + 20 * spread[self.docs])
        # An impact is below 2**20; with the document in the low bits, the maximum also tells where it is.
        self.tables = [self.impacts << 32 | self.docs]
        longest = int(np.diff(self.starts).max(initial=0))
        while 2 << (len(self.tables) - 1) <= longest:
            half = 1 << (len(self.tables) - 1)
            below = self.tables[-1]
            table = below.copy()
            np.maximum(below[:-half], below[half:], out=table[:-half])
            self.tables.append(table)
        self.tables = np.array(self.tables).reshape(len(self.tables), -1)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` documents with the highest scores above 0 as (score, place in the shard), best first."""
        held = (self.found[terms] >= 0) & (weights > 0)
        lists, weights = self.found[terms[held]], weights[held][:, None]
        if not len(lists):
            return []
        # places[t, d]: where in the flat lists the first posting of term t at or after document d is
        places = np.zeros((len(lists), len(self.ids) + 1), dtype=np.int64)
        for row, at in enumerate(lists):
            places[row, self.docs[self.starts[at] : self.starts[at + 1]] + 1] = 1
        np.cumsum(places, axis=1, out=places)
        places += self.starts[lists][:, None]

        top: list[tuple[int, int]] = []  # heap of (score, -document)
        low, high = np.array([0]), np.array([len(self.ids)])
        bound, split = self._bounds(places, weights, low, high)
        while len(low):
            if len(top) == k:
                worst, last = top[0]
                open_ = (bound > worst) | ((bound == worst) & (low < -last))
            else:
                open_ = bound > 0
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if len(low) > SPLIT_AT_ONCE:
                order = np.argpartition(-bound, SPLIT_AT_ONCE)
                now, later = order[:SPLIT_AT_ONCE], order[SPLIT_AT_ONCE:]
            else:
                now, later = np.arange(len(low)), np.arange(0)
            for entry in zip(self._scores(places, weights, split[now]).tolist(), (-split[now]).tolist()):
                if len(top) < k:
                    heapq.heappush(top, entry)
                elif entry > top[0]:
                    heapq.heapreplace(top, entry)
            parts_low, parts_high = np.concatenate([low[now], split[now] + 1]), np.concatenate([split[now], high[now]])
            some = parts_low < parts_high
            parts_low, parts_high = parts_low[some], parts_high[some]
            parts_bound, parts_split = self._bounds(places, weights, parts_low, parts_high)
            low, high = np.concatenate([low[later], parts_low]), np.concatenate([high[later], parts_high])
            bound, split = np.concatenate([bound[later], parts_bound]), np.concatenate([split[later], parts_split])
        return [(score, -document) for score, document in sorted(top, reverse=True)]

    def _scores(self, places: np.ndarray, weights: np.ndarray, documents: np.ndarray) -> np.ndarray:
        at = places[:, documents]
        has = places[:, documents + 1] > at
        return (weights * np.where(has, self.impacts[np.minimum(at, len(self.impacts) - 1)], 0)).sum(axis=0)

    def _bounds(self, places: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval a bound on its documents' scores, and the document to split it at."""
        if not len(low):
            return low, low
        start, end = places[:, low], places[:, high]
        level = np.frexp(np.maximum(end - start, 1))[1] - 1
        right = np.maximum(end - (1 << level), 0)
        left = np.minimum(start, self.tables.shape[1] - 1)
        largest = np.where(end > start, np.maximum(self.tables[level, left], self.tables[level, right]), 0)
        added = weights * (largest >> 32)
        split = largest[added.argmax(axis=0), np.arange(len(low))] & 0xFFFFFFFF
        return added.sum(axis=0), split


def _searched(terms: np.ndarray, queries: list[np.ndarray], weights: np.ndarray, k: int, documents: int, all_terms: int):
    def hits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame.itertuples():
                lists = _ShardLists(shard, terms, documents, all_terms)
                rows = [
                    (number, int(lists.ids[document]), score)
                    for number, places in enumerate(queries)
                    for score, document in lists.best(places, weights[places], k)
                ]
                yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    return hits


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Queries with their different terms, as many at a time as have ``BLOCK_TERMS`` together.

    Rows with the same id are one query with the terms of all of them.
    """
    block, held, last, parts = [], 0, None, []
    for row in queries.orderBy("id").toLocalIterator():
        if parts and row["id"] != last:
            block.append((last, np.unique(np.concatenate(parts))))
            held, parts = held + len(block[-1][1]), []
            if held >= BLOCK_TERMS:
                yield block
                block, held = [], 0
        last = row["id"]
        parts.append(term_hashes([row["text"]])[0])
    if parts:
        block.append((last, np.unique(np.concatenate(parts))))
    if block:
        yield block


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, rank, doc_id, score``: the ``k`` best documents of the index for every query.

    Only documents that score above 0 are returned, equal scores by ascending
    ``doc_id``, missing ids last. Documents that repeat an id are ranked each on its own.
    Queries pass through the Spark driver in blocks of bounded size, and each
    block reads the index twice. Queries that repeat an id count as one; a null or
    empty query, or an empty index, has no results.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum("documents"), F.sum("terms")).first()
    documents, all_terms = totals[0] or 0, totals[1] or 0
    path = fresh_folder(spark, "search-results")
    query_id = queries.schema[id_column]
    spark.createDataFrame([], f"id {query_id.dataType.simpleString()}, doc_id long, score long").write.parquet(path)
    for block in _query_blocks(queries.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))):
        terms = np.unique(np.concatenate([own for _, own in block]))
        counted = index.mapInPandas(_document_frequencies(terms), "term int, documents long").groupBy("term").agg(F.sum("documents"))
        weights = np.zeros(len(terms), dtype=np.int64)
        for term, df in counted.collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        places = [np.searchsorted(terms, own) for _, own in block]
        hits = index.mapInPandas(_searched(terms, places, weights, k, documents, all_terms), HIT_SCHEMA)
        ids = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(block)], f"query int, id {query_id.dataType.simpleString()}")
        hits.join(F.broadcast(ids), "query").select("id", "doc_id", "score").write.mode("append").parquet(path)
    ranked = top_k_per_group(spark.read.parquet(path), ["id"], [F.desc("score"), F.asc("doc_id")], k)
    return ranked.select(F.col("id").alias(id_column), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    index = build_index(read_table(spark, data_dir, "documents"), fresh_folder(spark, "search-index"))
    return search(index, read_table(spark, data_dir, "benchmark"))
