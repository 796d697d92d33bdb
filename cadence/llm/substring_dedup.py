"""Passages repeated across documents, found with fixed-block anchors.

A repeat of ``width`` words always holds one whole block of ``(width + 1) // 2``
words that starts at a multiple of that length in the document it came from.

1. Every document's non-overlapping blocks form the index, and every rolling
   window of block length is probed against it. Both travel as packed arrays,
   one row per group of documents and hash bucket.
2. Round every anchor found this way, the ``width``-word windows holding it are
   hashed and matched exactly by their smallest document. The union of a
   document's matched windows is its maximal repeats, and is removed.

Documents with an anchor are written to the session's shared folder between
the two steps, so the second does not repeat the first if an executor is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.words import encoded, mixed, window_hashes, word_hashes
from cadence.session import fresh_folder
from cadence.sources.tables import read_table

GROUP_BYTES = 1 << 23
ANCHOR_KEY_BYTES = 5
WINDOW_KEY_BYTES = 8
FOUND_SCHEMA = "home int, docs binary, keys binary"
SHARED_SCHEMA = "doc_id long, keys binary"
PROBE_SCHEMA = "bucket int, docs binary, counts binary, keys binary, indexed binary"


def _groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows in groups of about ``GROUP_BYTES`` of text, with the encoded texts."""
    for frame in frames:
        texts = encoded(frame["text"])
        group = np.cumsum([len(t) for t in texts]) // GROUP_BYTES
        for number in np.unique(group):
            rows = np.flatnonzero(group == number)
            yield frame.iloc[rows], texts[rows[0] : rows[-1] + 1]


def _pack(keys: np.ndarray, width: int) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    keys = np.zeros((len(data) // width, 8), dtype=np.uint8)
    keys[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(-1, width)
    return keys.view(np.uint64)[:, 0]


def _probes(doc_ids: np.ndarray, owner: np.ndarray, keys: np.ndarray, bucket: np.ndarray, indexed: np.ndarray, width: int) -> pd.DataFrame:
    """Rows for ``PROBE_SCHEMA``: each bucket's keys in document order."""
    rows = []
    for number, part in _by_value(bucket):
        docs, counts = np.unique(owner[part], return_counts=True)
        rows.append((number, doc_ids[docs].tobytes(), counts.astype(np.uint32).tobytes(), _pack(keys[part], width), np.packbits(indexed[part]).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "docs", "counts", "keys", "indexed"])


def _offsets(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all words of a group: their document's number, place in it and words left from there on."""
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, place, np.repeat(counts, counts) - place


def _anchor_probes(width: int, buckets: int):
    block = (width + 1) // 2

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in _groups(frames):
            words, counts = word_hashes(texts)
            owner, place, left = _offsets(counts)
            hashes = window_hashes(words, block)
            # a document shorter than a repeat can neither hold nor give one
            use = np.flatnonzero((left >= block) & (left + place >= width))
            hashes = hashes[use]
            bucket = (hashes >> np.uint64(40)) % np.uint64(buckets)
            keys = hashes & np.uint64(2**40 - 1)
            yield _probes(frame["doc_id"].to_numpy(np.int64), owner[use], keys, bucket, place[use] % block == 0, ANCHOR_KEY_BYTES)

    return batches


def _shared_keys(width: int, with_first: bool, homes: int):
    """Pairs of document and key where a document of smaller id has indexed the key.

    They leave in one row for each ``home``, the part of the documents where a
    document's keys of all buckets meet again. ``with_first`` also tells the smallest document itself, so that it can show
    its own windows.
    """

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([_unpack(data, width) for data in rows["keys"]])
        docs = np.concatenate([np.repeat(np.frombuffer(d, np.int64), np.frombuffer(c, np.uint32)) for d, c in zip(rows["docs"], rows["counts"])])
        sizes = [len(data) // width for data in rows["keys"]]
        indexed = np.concatenate([np.unpackbits(np.frombuffer(f, np.uint8), count=n).astype(bool) for f, n in zip(rows["indexed"], sizes)])
        known, number = np.unique(keys[indexed], return_inverse=True)
        if not len(known):
            return pd.DataFrame({"home": [], "docs": [], "keys": []})
        first = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(first, number, docs[indexed])
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        later = (known[at] == keys) & (docs > first[at])
        if with_first:
            repeated = np.zeros(len(known), dtype=bool)
            repeated[at[later]] = True
            later = (known[at] == keys) & (docs >= first[at]) & repeated[at]
        keys, docs = keys[later], docs[later]
        parts = _by_value(docs % homes)
        return pd.DataFrame({"home": [h for h, _ in parts], "docs": [docs[p].tobytes() for _, p in parts], "keys": [keys[p].tobytes() for _, p in parts]})

    return match


def _by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each distinct value and the places that hold it."""
    order = np.argsort(values, kind="stable")
    found, firsts = np.unique(values[order], return_index=True)
    return list(zip(found.tolist(), np.split(order, firsts[1:]))) if len(found) else []


def _keys_by_document(rows: pd.DataFrame) -> pd.DataFrame:
    docs = np.frombuffer(b"".join(rows["docs"]), np.int64)
    keys = np.frombuffer(b"".join(rows["keys"]), np.uint64)
    parts = _by_value(docs)
    return pd.DataFrame({"doc_id": [doc for doc, _ in parts], "keys": [np.unique(keys[part]).tobytes() for _, part in parts]})


def _shared(probes: DataFrame, width: int, with_first: bool, homes: int) -> DataFrame:
    found = probes.groupBy("bucket").applyInPandas(_shared_keys(width, with_first, homes), FOUND_SCHEMA)
    return found.groupBy("home").applyInPandas(_keys_by_document, SHARED_SCHEMA)


def _known(hashes: np.ndarray, counts: np.ndarray, own_keys) -> np.ndarray:
    """Whether each hash is among its own document's keys."""
    ends = np.cumsum(counts)
    found = np.zeros(len(hashes), dtype=bool)
    for start, end, keys in zip(ends - counts, ends, own_keys):
        found[start:end] = np.isin(hashes[start:end], np.frombuffer(keys, np.uint64))
    return found


def _reach(hits: np.ndarray, before: int, after: int) -> np.ndarray:
    """Marks every place from ``before`` ahead of a hit to ``after`` behind it."""
    at = np.flatnonzero(hits)
    change = np.zeros(len(hits) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(at - before, 0), 1)
    np.add.at(change, np.minimum(at + after + 1, len(hits)), -1)
    return np.cumsum(change[:-1]) > 0


def _padded(hashes: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate((hashes, np.zeros(length - len(hashes), dtype=np.uint64)))


def _window_probes(width: int, buckets: int):
    block = (width + 1) // 2

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in _groups(frames):
            words, counts = word_hashes(texts)
            owner, place, left = _offsets(counts)
            anchors = _padded(window_hashes(words, block), len(words)) & np.uint64(2**40 - 1)
            near = _reach(_known(anchors, counts, frame["keys"]) & (left >= block), width - block, 0)
            use = np.flatnonzero(near & (left >= width))
            hashes = window_hashes(words, width)[use]
            # a second hash deals the buckets, so that equal keys agree in more than 64 bits
            bucket = (window_hashes(mixed(words), width)[use] >> np.uint64(32)) % np.uint64(buckets)
            yield _probes(frame["doc_id"].to_numpy(np.int64), owner[use], hashes, bucket, np.ones(len(use), dtype=bool), WINDOW_KEY_BYTES)

    return batches


def _word_digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _cut(width: int):
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, texts in _groups(frames):
            words, counts = word_hashes(texts)
            hashes = _padded(window_hashes(words, width), len(words))
            left = _offsets(counts)[2]
            gone = _reach(_known(hashes, counts, frame["keys"]) & (left >= width), 0, width - 1)
            rows = []
            for doc_id, text, removed in zip(frame["doc_id"], texts, np.split(gone, np.cumsum(counts)[:-1])):
                own = text.split()
                kept = [own[at] for at in np.flatnonzero(~removed)]
                rows.append((doc_id, _word_digest(own), int(removed.sum()), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "words_sha256", "n_removed", "kept_text"])

    return batches


def repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Documents that lose words: ``doc_id``, ``words_sha256``, ``n_removed`` and ``kept_text``.

    A word goes if a run of ``width`` words that covers it also occurs in a
    document of smaller id; runs are judged on the texts as given. Kept words
    are joined by one space. Rows without an id or text are never compared, and
    rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text")).where("doc_id is not null and text is not null")
    anchors = _shared(texts.mapInPandas(_anchor_probes(width, buckets), PROBE_SCHEMA), ANCHOR_KEY_BYTES, True, buckets)
    path = fresh_folder(spark, "anchored-documents")
    texts.join(anchors, "doc_id").write.parquet(path)
    anchored = spark.read.parquet(path)
    repeats = _shared(anchored.mapInPandas(_window_probes(width, buckets), PROBE_SCHEMA), WINDOW_KEY_BYTES, False, buckets)
    return (
        anchored.select("doc_id", "text")
        .join(repeats, "doc_id")
        .mapInPandas(_cut(width), "doc_id long, words_sha256 string, n_removed long, kept_text string")
        .distinct()
    )


def word_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``words_sha256`` of the words joined by one space, per row."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(len(words), _word_digest(words)) for words in (text.split() for text in encoded(frame["text"]))]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "n_words": [n for n, _ in found], "words_sha256": [digest for _, digest in found]})

    return docs.select("doc_id", "text").mapInPandas(batches, "doc_id long, n_words long, words_sha256 string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words it loses as repeats of 50 words or more, and a digest of what is kept."""
    docs = read_table(spark, data_dir, "documents")
    cut = repeated_passages(docs).select("doc_id", "words_sha256", "n_removed", F.sha2("kept_text", 256).alias("cut_sha256"))
    return (
        word_digests(docs)
        .join(cut, ["doc_id", "words_sha256"], "left")
        .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("cut_sha256", "words_sha256").alias("kept_sha256"))
    )
