import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from channelstream.llm.mixing import mix
from channelstream.llm.tables import written


def test_each_stage_keeps_what_it_should(spark):
    """On the small stored corpus with odd rows."""
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id: r.text for r in docs.collect()}
        docs = written(stage(spark, docs, tables_dir), f"test-{name}")
        rows = docs.collect()
        kept[name] = {r.doc_id for r in rows}
        assert len(rows) == len(kept[name]) and kept[name] <= set(before)
        assert docs.columns[: len(columns)] == columns
        if name == "language_id":
            lettered = {i for i, t in before.items() if re.search(r"[^\W\d_]", t or "")}
            assert kept[name] <= lettered and len(kept[name]) > 0.99 * len(lettered)
        if name == "exact_dedup":
            plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in before.values()]
            assert len(rows) == len(set(plain)) < len(plain)
    assert kept["ngram_jaccard"] == kept["source_mixing"] == kept["sentencepiece"]
    assert docs.where(F.size("piece_ids") == 0).count() == 0


def test_columns_of_the_input_stay(spark):
    """Also those that carry names which the stages use themselves."""
    rows = [(i, f"some words of the text number {i}", "en", "s", 7.5, "x", "y", 3) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, accepted string, place string, row int")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect())) == rows


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_encoded_documents_keep_the_order_of_the_mixture(spark):
    """Also when the mixture's files differ in size and are read in another order."""
    rows = [(i, "some words " * (20_000 if i % 3 else 40_000), "en", f"s{i % 3}", 0) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    files = [written(mixed.where(part).coalesce(1), "test-mixed") for part in ("slot < 1", "slot BETWEEN 1 AND 2", "slot > 2")]
    stored = files[2].unionByName(files[0]).unionByName(files[1])
    encoded = written(corpus_pipeline.encode_pieces(spark, stored, ""), "test-encoded")
    slots = {r.doc_id: r.slot for r in mix(docs).collect()}
    in_order = [r.doc_id for r in encoded.orderBy("slot").select("doc_id").collect()]
    assert len(in_order) == 24 and len(set(slots.values())) > 3
    assert [slots[i] for i in in_order] == sorted(slots.values())


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_duplicates, corpus_pipeline.drop_near_duplicates])
@pytest.mark.parametrize("stored", [True, False])
def test_one_copy_stays_when_ids_repeat_or_are_missing(spark, stage, stored):
    rows = [(1, "first text"), (1, "first text"), (None, "first text"), (2, "second text"), (3, "second text"),
            (3, "only here"), (None, "without id"), (None, "without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = stage(spark, written(docs, "test-repeated") if stored else docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(1, "first text"), (3, "only here"), (2, "second text"), (None, "without id")]
