"""Near-duplicate documents by SimHash.

A fingerprint bit is set when it is set in more than half of the hashes of a
text's word shingles. To find fingerprints that differ in few bits, the 64 bits
are split into more blocks than bits may differ: close pairs then agree on a
whole choice of blocks, which serves as join key before the distance is
verified. Documents with one fingerprint are folded first, so only different
fingerprints are compared.

A key shared by more than ``CROWD`` fingerprints is not paired off. There, two
fingerprints are linked through a value that differs from both in at most
``distance / 2`` bits (one bit, for a distance of two), which exists exactly
when they are close enough and costs a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.words import encoded, text_blocks
from cadence.sources.tables import read_table

SEED = 42
BITS = 64
CROWD = 200


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of every ``width`` lower-cased words in a row; of all words if there are fewer."""
    words = text.lower().split()
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)] if words else []
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    digest = xxhash.xxh64_intdigest
    return [digest(line[start:end], SEED) for start, end in zip(starts.tolist(), ends[width - 1 :].tolist())]


def fingerprints(texts: list[bytes], width: int) -> np.ndarray:
    """One signed 64-bit fingerprint per text; zero for a text without words."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for first, last in text_blocks(texts):
        hashes = [shingle_hashes(text, width) for text in texts[first:last]]
        counts = np.array([len(h) for h in hashes])
        filled = np.flatnonzero(counts)
        if not len(filled):
            continue
        flat = np.array([h for part in hashes for h in part], dtype=">u8")
        bits = np.unpackbits(flat.view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, np.cumsum(counts[filled]) - counts[filled], axis=0, dtype=np.int32)
        packed = np.packbits(ones * 2 > counts[filled][:, None], axis=1)
        out[first + filled] = packed.view(">u8")[:, 0]
    return out.view(np.int64)


def document_fingerprints(docs: DataFrame, width: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "bits": fingerprints(encoded(frame["text"]), width)})

    # bigint ids pass through as they are; a null id stays null
    ids = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return ids.mapInPandas(batches, "doc_id long, bits long")


def _block_masks(distance: int) -> list[int]:
    """Masks of every choice of blocks that a pair within ``distance`` may agree on."""
    blocks = distance + 3
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return [signed(sum(chosen)) for chosen in combinations(parts, blocks - distance)]


def close_pairs(values: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)``, a > b, that connect all distinct ``bits`` within ``distance`` of each other."""
    masks = F.array(*[F.lit(mask) for mask in _block_masks(distance)])
    keyed = values.select("bits", F.posexplode(masks).alias("block", "mask")).select(
        "bits", "block", F.col("bits").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = keyed.groupBy("block", "key").count().where("count > 1")
    keyed = keyed.join(shared, ["block", "key"])
    small = keyed.where(F.col("count") <= CROWD)
    left, right = small.select("block", "key", F.col("bits").alias("a")), small.select("block", "key", F.col("bits").alias("b"))
    pairs = left.join(right, ["block", "key"]).where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))

    crowded = keyed.where(F.col("count") > CROWD).select("bits").distinct()
    flips = [0]
    for changed in range(1, distance // 2 + 1):
        flips += [sum(1 << bit for bit in bits) for bits in combinations(range(BITS), changed)]
    near = F.array(*[F.lit(flip - (1 << BITS) if flip >> (BITS - 1) else flip) for flip in flips])
    hubs = crowded.select("bits", F.explode(near).alias("flip")).select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("hub"))
    through = hubs.join(hubs.groupBy("hub").agg(F.min("bits").alias("b")), "hub").where("bits > b").select(F.col("bits").alias("a"), "b")
    return pairs.select("a", "b").unionAll(through).distinct()


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``bits`` and ``component_id``, the smallest id linked to it directly or through others.

    ``distance`` is even. Null and empty texts share the fingerprint zero and
    are linked like any other. Rows without an id take part and get the
    component of their fingerprint, which is null if no linked row has an id.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    prints = document_fingerprints(docs, width, id_column, text_column).persist()
    groups = prints.groupBy("bits").agg(F.min("doc_id").alias("first")).persist()
    roots = connected_components(close_pairs(groups.select("bits"), distance))
    grouped = groups.join(roots, groups["bits"] == roots["node"], "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("bits", "component_id")
    return prints.join(members, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs``, all columns, with the document of smallest id left of each linked group.

    A row without an id goes by a number made from its text, above usual ids, so
    it stays if nothing with an id is linked to it. Rows that repeat an id stay together.
    """
    from_text = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    key = F.coalesce(F.col("doc_id").cast("long"), from_text)
    linked = near_duplicates(docs.select(key.alias("doc_id"), "text"), width, distance)
    kept = linked.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, key == kept["_kept"], "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group at two or fewer differing bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
