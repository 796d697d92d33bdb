"""Benchmark passages inside documents, found with a prefix-filtered containment join.

A window is ``width`` consecutive words of a benchmark item (a shorter item is
one window). A document contains a window only if it contains the window's
rarest word, so that word alone, the window's prefix when its words are ordered
by rarity, is joined with the documents' words. A match is placed by the word's
offset, must fit within the document, and counts once all the window's words
agree. Rarity is counted over all documents.

Up to ``BROADCAST_WINDOWS`` windows are sent to every task, which then compares
them with the documents in place. More are joined by a shuffle on their rarest
words, and each such word in a document travels with the words around it. Either
way the documents are read a fixed number of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table

# Separators: every ASCII character except digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_WINDOWS = 100_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def _folded(words: Column) -> Column:
    """Words joined by spaces, with only A-Z lower-cased."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, id_column: str, text_column: str, width: int) -> DataFrame:
    """Distinct windows of all items: their text, words and the ids of the items that hold them."""
    items = benchmark.select(F.col(id_column).cast("string").alias("item"), _words(F.col(text_column)).alias("words"))
    last = F.greatest(F.size("words") - width, F.lit(0))
    return (
        items.where(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item", _folded(F.slice("words", F.col("start") + 1, width)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def _anchored(windows: DataFrame, doc_words: DataFrame, few: bool) -> DataFrame:
    """Each window with its rarest word over the documents and that word's offset."""
    placed = windows.select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    placed = placed.withColumn("word", F.lower("word"))
    words = doc_words.select(F.explode_outer("words").alias("word")).select(F.lower("word").alias("word"))
    if few:
        words = words.join(F.broadcast(placed.select("word").distinct()), "word")
    counts = words.groupBy("word").count()
    rarest = placed.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "word")).alias("rarest"),
        F.count(F.lit(1)).alias("length"),
    )
    return windows.join(rarest, "window").select(
        "window", "items", F.col("length").cast("int").alias("length"), F.col("rarest.offset").alias("offset"), F.col("rarest.word").alias("anchor")
    )


def _surrounded(places: DataFrame, width: int) -> DataFrame:
    """Keep of ``words`` only those that a window over the word at ``at`` can hold; ``skipped`` counts those cut before it."""
    skipped = F.greatest(F.col("at") - width + 1, F.lit(0))
    return places.where("at is not null").select("id", "n_words", "at", "word", skipped.alias("skipped"), F.slice("words", skipped + 1, 2 * width - 1).alias("words"))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Per document id: word count, words inside benchmark windows, and the items' ids in string order.

    Null and wordless texts have no words and no hits, and an empty benchmark
    hits nothing. Rows that repeat an id are judged as one document with all
    their matches. Items without an id mark words but are not listed.
    """
    doc_words = docs.select(F.col(id_column).alias("id"), _words(F.col(text_column)).alias("words"))
    windows = benchmark_windows(benchmark, item_id_column, item_text_column, width).persist()
    few = windows.count() <= BROADCAST_WINDOWS
    anchored = _anchored(windows, doc_words, few)
    places = doc_words.select("id", F.size("words").alias("n_words"), "words", F.posexplode_outer("words").alias("at", "word"))
    start, skipped = F.col("at") - F.col("offset"), F.lit(0) if few else F.col("skipped")
    agrees = (
        (F.lower("word") == F.col("anchor"))
        & (start >= 0)
        & (start + F.col("length") <= F.col("n_words"))
        & (_folded(F.slice("words", F.greatest(start - skipped, F.lit(0)) + 1, F.col("length"))) == F.col("window"))
    )
    span = F.when(F.col("window").isNotNull(), F.struct(start.alias("start"), "length")).alias("span")
    if few:
        # a document's first word also stands for the document, so that those without a hit stay
        joined = places.join(F.broadcast(anchored), agrees, "left").where(F.col("window").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
        found = joined.select("id", "n_words", span, "items")
    else:
        hits = _surrounded(places, width).join(anchored, agrees).select("id", "n_words", span, "items")
        found = hits.unionByName(doc_words.select("id", F.size("words").alias("n_words")), allowMissingColumns=True)
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return (
        found.groupBy("id")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, all columns kept.

    Texts are told apart by their hash, not their id, so rows without an id or
    with a repeated one are judged each by its own text. Null texts stay.
    """
    hashed = docs.select(F.md5("text").alias("doc_id"), "text")
    leaked = benchmark_hits(hashed, benchmark, width).where("n_hit > 0").select(F.col("doc_id").alias("_leaked"))
    return docs.join(leaked, F.md5(docs["text"]) == leaked["_leaked"], "left_anti")


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats a benchmark item, in windows of ten words."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
