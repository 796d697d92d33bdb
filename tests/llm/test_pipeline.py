"""Each stage of the corpus pipeline, judged on what it was given."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cadence.llm import decontamination, quality, simhash, toxicity
from cadence.sources.tables import read_table


@pytest.fixture(scope="module")
def given_and_kept(spark, sf_dir, tmp_path_factory):
    """What each stage gets and what it keeps, by its name."""
    found, docs = {}, read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = str(tmp_path_factory.mktemp("stages") / str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        found[name] = docs, spark.read.parquet(path)
        docs = found[name][1]
    return found


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_columns_stay_until_packing(given_and_kept):
    for name, (given, kept) in given_and_kept.items():
        assert kept.columns == given.columns or name == "best-fit packing"


def test_good_documents_stay(spark, sf_dir, given_and_kept):
    given, kept = given_and_kept["quality classifier"]
    assert ids(kept) == ids(quality.document_quality(spark, sf_dir).where("predicted = 1"))
    labels = {r.doc_id: r.quality for r in read_table(spark, sf_dir, "labels").where("quality is not null").collect()}
    left, known = ids(kept), ids(given) & set(labels)
    assert np.mean([(doc_id in left) == (labels[doc_id] == 1) for doc_id in known]) > 0.97


def test_one_of_each_text_stays(given_and_kept):
    given, kept = given_and_kept["exact dedup"]
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) < given.count()
    assert set(texts) == {r.text for r in given.collect()}


def test_one_of_each_near_group_stays(spark, sf_dir, given_and_kept):
    given, kept = given_and_kept["SimHash near-dedup"]
    capitals = F.translate("text", decontamination.LOWER, decontamination.UPPER)
    copies = given.where("doc_id % 10 = 0").withColumns({"doc_id": -F.col("doc_id") - 1, "text": capitals})
    both = given.unionAll(copies)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(both).collect()}
    for left in (ids(kept), ids(corpus_pipeline.drop_near_copies(spark, both, sf_dir))):
        assert sorted(groups[doc_id] for doc_id in left) == sorted(set(groups.values())) and len(left) < len(groups)


def test_only_leaked_documents_go(spark, sf_dir, given_and_kept):
    given, kept = given_and_kept["benchmark decontamination"]
    hits = decontamination.benchmark_hits(given, read_table(spark, sf_dir, "benchmark"))
    assert ids(kept) == ids(hits.where("n_hit = 0")) < ids(given)


def test_packed_ids_are_the_texts(given_and_kept):
    given, packed = given_and_kept["best-fit packing"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + bytes(r.ids)
    texts = {r.doc_id: r.text or "" for r in given.collect()}
    assert pieces == {doc_id: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes() for doc_id, text in texts.items()}


@pytest.mark.parametrize("scores", [quality.quality_scores, toxicity.toxicity_scores])
def test_scores_of_odd_rows(spark, sf_dir, scores):
    labels = read_table(spark, sf_dir, "labels")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-1, ""), (-2, "word " * 400_000), (None, "a text"), (-3, "?!")], "doc_id long, text string")
    # columns named like those of the result and of the labels
    clashing = docs.unionAll(odd).withColumns({name: F.lit("clash") for name in ("label", "held_out", "score", "x", "quality")})
    found = scores(clashing, labels, F.col("doc_id") % 2 == 0)
    assert found.columns == ["doc_id", "held_out", "score"]
    rows = found.where("doc_id < 0 or doc_id is null").collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert found.count() == clashing.count()
    assert scores(clashing.limit(0), labels, F.lit(False)).count() == 0
