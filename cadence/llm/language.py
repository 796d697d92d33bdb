"""Language identification by compression.

A text compresses best with a dictionary in its own language. Every language's
dictionary is made of passages from texts known to be in it, and is given to Zstandard
as raw content, so words and word parts found there cost a text little. The language
with the smallest result is chosen; where the next one comes close, the choice is
marked as uncertain.

Only letters count: they are lower-cased, and everything else becomes one space. Whole
texts are compressed, in blocks, as a long text would otherwise become its own dictionary.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.relational import top_k_per_group
from cadence.sources.tables import read_table

UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")
BLOCK_BYTES = 4096
DICTIONARY_BYTES = 32 << 10
# A language is learned from one passage of each of at most PASSAGES different texts.
PASSAGES = 256
PASSAGE_LENGTH = 256
# The next language's result must be larger by this share for a choice to be certain.
MARGIN = 0.02


def _letters(text: str) -> bytes:
    return " ".join(WORDS.findall(text.lower())).encode()


class LanguageModel:
    """One dictionary per language; on equal results the language with more known texts wins."""

    def __init__(self, passages: dict[str, list[str]], texts: dict[str, int]):
        self.names = sorted(passages, key=lambda name: (-texts.get(name, 0), name))
        self.dictionaries = [b" ".join(map(_letters, passages[name]))[:DICTIONARY_BYTES] for name in self.names]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Made in every task, as they cannot be sent there."""
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=14, hash_log=15, search_log=4, min_match=4, target_length=32, strategy=zstandard.STRATEGY_LAZY,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        made = []
        for content in self.dictionaries:
            # shorter content is no valid dictionary
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) >= 8 else None
            made.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=data))
        return made

    def identify(self, text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
        """The language, its share of certainty from 0 to 1, and whether the next one is far enough behind."""
        letters = _letters(text or "")
        if not compressors or not any(letter.isalpha() for letter in letters.decode()):
            return UNKNOWN, 0.0, False
        blocks = [letters[at : at + BLOCK_BYTES] for at in range(0, len(letters), BLOCK_BYTES)]
        sizes = np.array([sum(len(compressor.compress(block)) for block in blocks) for compressor in compressors])
        best = int(sizes.argmin())
        behind = np.delete(sizes, best) - sizes[best]
        return self.names[best], float(1 / (1 + np.exp2(-np.minimum(behind, 60.0)).sum())), bool((behind >= max(1, MARGIN * sizes[best])).all())


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Dictionaries for all values of ``lang`` in ``docs``, from a bounded sample of its texts.

    The sample takes texts in the order of their hashes, equal texts once, and from each
    a passage at a place that the hash decides. Rows without ``lang`` or text are left out.
    """
    known = docs.select("lang", "text").where("lang is not null and text is not null")
    hashed = F.xxhash64("text")
    start = F.pmod(hashed, F.greatest(F.length("text") - PASSAGE_LENGTH, F.lit(1))) + 1
    passage = F.col("text").substr(start.cast("int"), F.lit(PASSAGE_LENGTH))
    different = known.groupBy("lang", hashed.alias("hash")).agg(F.min(passage).alias("passage"))
    passages = defaultdict(list)
    for row in top_k_per_group(different, ["lang"], [F.asc("hash")], PASSAGES).orderBy("lang", "rank").toLocalIterator():
        passages[row["lang"]].append(row["passage"])
    return LanguageModel(passages, dict(known.groupBy("lang").count().collect()))


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, certain`` for every row of ``docs``.

    ``lang_pred`` is one of the model's languages, or ``und`` for a text that is
    null or has no letter; ``certain`` is false where another language comes close.
    Rows that repeat an id are judged each by its own text.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for frame in frames:
            found = pd.DataFrame([model.identify(text, compressors) for text in frame["text"]], columns=["lang_pred", "score", "certain"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), found], axis=1)

    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    return docs.select("doc_id", "text").mapInPandas(batches, f"{doc_id}, lang_pred string, score double, certain boolean")


def identified_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, certain``, learned from the rows for which ``held_out``, an expression over ``doc_id``, is false."""
    found = languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of them."""
    return identified_languages(read_table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
