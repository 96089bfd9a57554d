import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from channelstream.llm import language_id, toxicity
from channelstream.llm.language_id import fit_languages, identify


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def out_of_training(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_languages_of_held_out_documents(spark, tables_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = language_id.document_languages(spark, tables_dir).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == out_of_training(r.doc_id) and 0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert np.mean([r.lang_pred == docs[r.doc_id].lang for r in unseen]) > 0.98
    assert np.mean([r.accepted for r in unseen]) > 0.98


def test_odd_texts_get_a_defined_language(spark):
    texts = {0: None, 1: "", 2: "12 34 ---", 3: "the house and the tree", 4: "das Haus und der Baum " * 20_000, 5: "x"}
    sample = [("the house and the tree are here", "en"), ("das Haus und der Baum sind hier", "de")] * 30
    model = language_id.train([t for t, _ in sample], [lang for _, lang in sample])
    df = spark.createDataFrame(list(texts.items()) + [(3, texts[3])], "doc_id long, text string").withColumn("score", F.lit("old"))
    rows = language_id.identify(df, model).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 7 and [got[i].lang_pred for i in range(5)] == ["und", "und", "und", "en", "de"]
    assert got[5].lang_pred in ("en", "de")
    assert not any(got[i].accepted for i in range(3))


def test_without_labels_nothing_is_accepted(spark):
    docs = spark.createDataFrame([(1, "some text", None), (None, "more", None)], "doc_id long, text string, lang string")
    rows = language_id.identify(docs, language_id.fit_languages(docs)).collect()
    assert [(r.lang_pred, r.accepted) for r in rows] == [("und", False)] * 2
    assert language_id.identify(docs.limit(0), language_id.fit_languages(docs.limit(0))).count() == 0


def test_toxicity_of_held_out_documents(spark, tables_dir):
    rows = toxicity.document_toxicity(spark, tables_dir).join(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id").join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id", "left").collect()
    assert all(r.held_out == out_of_training(r.doc_id) and r.predicted == int(r.score >= 0.3) for r in rows)
    insults = ("idiot", "moron", "scum", "worthless", "stupid")  # how this test tells documents that insult
    unseen = [r for r in rows if r.held_out]
    rude = [r.predicted for r in unseen if any(f" {w} " in (r.text or "") for w in insults)]
    assert len(rude) > 5 and np.mean(rude) > 0.9
    assert np.mean([r.predicted for r in unseen if r.toxic == 0]) < 0.1


def test_odd_texts_get_a_toxicity_score(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(99, None)], "doc_id long, toxic int")
    names = "my our his her the a this that one some any your their no every".split()
    docs = spark.createDataFrame(  # invented sentences
        [(i, f"you are {names[i % 15]}{' rotten' * (i % 2)} friend") for i in range(60)] + [(61, None), (62, ""), (63, "you are my rotten friend " * 20_000)],
        "doc_id long, text string").withColumn("toxic", F.lit("x"))
    model = toxicity.fit_toxicity(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(rows) == 63 and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[63].predicted == 1 and rows[61].score == rows[62].score < rows[63].score
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).count() == 63


def test_a_smaller_sample_changes_neither_the_level_of_scores_nor_the_words_counted(spark):
    words = "red green blue black white grey brown pink".split()  # invented texts that tell nothing of their label
    rows = [(i, " ".join(words[(i * k + i // 7) % 8] for k in (1, 3, 5, 7)), int(i % 10 == 0)) for i in range(6000)]
    rows += [(i, "seldom seen", 0) for i in range(6000, 6030)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    models = [toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), n) for n in (60, 6000)]
    assert all(set(m.vocabulary) == {*words, "seldom", "seen"} for m in models)
    for model in models:
        scores = [r.score for r in toxicity.score_toxicity(docs.where("doc_id < 6000"), model).collect()]
        assert 0.05 < np.mean(scores) < 0.2  # one in ten is toxic


def test_labels_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    texts = toxicity.labelled_texts(docs, labels)
    expected = {i for i in range(40) if zlib.crc32(str(i).encode()) % 4 != 2}
    assert {(r.doc_id, r.toxic) for r in texts.collect()} == {(i, i % 2) for i in expected}
    assert "Broadcast" not in texts._jdf.queryExecution().executedPlan().toString()


def test_numbers_and_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "plain words here" if i % 2 else "des mots simples", "en" if i % 2 else "fr") for i in range(40)],
                                 "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½ ² 100 ①"), (2, None), (3, "--")], "doc_id long, text string")
    found = identify(odd, fit_languages(docs)).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in found} == {("und", 0.0, False)}


def test_language_models_match_a_plain_count(spark):
    words = "red green blue black white grey".split()  # invented texts
    texts = [(" ".join(words[(i * k + i // 5 + k * k) % (6 - i % 2)] for k in range(1, 9)), i % 2) for i in range(400)]
    texts.append((" ".join(["red blue"] * 8_000), 1))  # weighs as much as its share of 20,000 characters
    model = toxicity.estimate(spark.createDataFrame(texts, "text string, toxic int").repartition(3))
    numbers = {w: k for k, w in enumerate(sorted(words), 1)}
    assert model.vocabulary == numbers

    counts = [defaultdict(float), defaultdict(float)]
    for text, label in texts:
        row = [0] + [numbers[w] for w in text.split()]
        weight = int(1000 * min(1, 20_000 / len(text))) / 1000
        for pair in zip(row, row[1:]):
            counts[label][pair] += weight
    both = {pair: counts[0][pair] + counts[1][pair] for pair in {*counts[0], *counts[1]}}
    discount = toxicity.DISCOUNT
    before = lambda seen, w: sum(n >= 1 for (_, second), n in seen.items() if second == w)
    first = lambda seen, v: sum(n for (one, _), n in seen.items() if one == v)
    pooled = {w: before(both, w) + 1 for w in range(7)}

    def word(label, w):
        mass = lambda u: max(before(counts[label], u) - discount, 0)
        everything = sum(before(counts[label], u) for u in range(7))
        spare = max(everything - sum(map(mass, range(7))), 1)
        share = lambda u: mass(u) + spare * pooled[u] / sum(pooled.values())
        return share(w) / sum(map(share, range(7)))

    def pair(label, v, w):
        after = sum(n >= 1 for (one, _), n in both.items() if one == v)
        return discount * after / first(both, v) * word(label, w) + max(counts[label][v, w] - discount, 0) / max(first(counts[label], v), 1)

    assert len(model.pairs) > 20
    for code, gain in zip(model.pairs.tolist(), model.pair_gain):
        v, w = divmod(code, 7)
        assert gain == pytest.approx(np.log(pair(1, v, w) / pair(0, v, w)), abs=1e-6)
    assert model.word_gain == pytest.approx([np.log(word(1, w) / word(0, w)) for w in range(7)])
