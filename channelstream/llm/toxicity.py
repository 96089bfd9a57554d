"""Toxicity scores from two class-conditional Kneser-Ney language models.

One word-bigram model is estimated on documents marked toxic, one on ordinary
documents. Both smooth in the manner of Kneser and Ney: a discounted bigram
estimate, then the number of distinct words that a word follows, and at last the
same pooled counts of both classes, so that rare expressions say little for
either class. A text's score is the difference of its two log-likelihoods per
word, put through a logistic curve that is fitted on documents neither model saw.

Words and pairs are counted over the whole texts of all labelled documents. The driver
gets the words that a fixed share of a label's documents hold, which are about as many
for any corpus, and the pairs of them that recur. Repeated rows count, and are scored,
each for itself. The curve has three parameters and is fitted on a sample, in
which each label weighs as much as it does among all labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import bounded_runs, held_out, labelled_sample, read_table, written

# The curve is fitted on so many documents of each label at most.
DOCUMENTS_PER_LABEL = 6_000

# A document is labelled as a whole, so a very long one would fill its label's counts
# with words that have no part in it: one of more characters weighs no more than one of so many.
FULL_WEIGHT_CHARS = 20_000

# Weighted counts are kept as integers, in parts of one occurrence.
OCCURRENCE = 1_000

DISCOUNT = 3

# A word has a number of its own if this share of one label's training documents hold
# it, and so many at least; all others share one.
LEAST_SHARE = 0.001
LEAST_DOCUMENTS = 5

# A word pair has an estimate of its own if the smaller class should hold it so many
# times; rarer pairs back off to single words, in both classes alike.
LEAST_EXPECTED = 5
TOXIC_FROM = 0.3

# Length of the passages that are compared besides the whole text.
PASSAGE_WORDS = 3

REMEMBERED_WORDS = 500_000
RUN_CHARS = 4_000_000

# Columns of counts, by label.
LABELS = ("ordinary", "hostile")

_NOT_LETTERS = re.compile(r"[\W\d_]+")


@lru_cache(REMEMBERED_WORDS)
def plain_word(token: str) -> str:
    """A token in lower case without what is no letter at its ends or inside."""
    return _NOT_LETTERS.sub("", token).lower()


@dataclass
class ToxicityModel:
    vocabulary: dict[str, int]  # word -> number from 1; 0 stands for all other words
    pairs: np.ndarray  # sorted codes of word pairs seen more than once
    pair_gain: np.ndarray  # their log-likelihood ratio, toxic over ordinary
    word_gain: np.ndarray  # by second word, for other pairs
    slopes: np.ndarray = field(default_factory=lambda: np.ones(2))  # for the whole text, for its worst passage
    offset: float = 0.0


def kneser_ney(follows: np.ndarray, context: np.ndarray, own: np.ndarray, pairs: np.ndarray, shared: np.ndarray, pooled: np.ndarray):
    """Log-probabilities of one class, of ``pairs`` and of single words.

    By word, ``follows`` is the number of distinct words before it and ``context`` how
    often it comes first in a pair; ``own`` counts ``pairs``. ``shared`` is the weight
    of backing off from each first word, ``pooled`` the distribution that single words
    back off to; both come from the two classes together.
    """
    n = len(pooled)
    kept = np.maximum(follows - DISCOUNT, 0)
    word = (kept + max(follows.sum() - kept.sum(), 1) * pooled) / max(follows.sum(), 1)
    word = word / word.sum()
    pair = shared[pairs // n] * word[pairs % n] + np.maximum(own - DISCOUNT, 0) / np.maximum(context, 1)[pairs // n]
    return np.log(pair), np.log(word)


class Numbering:
    """Numbers of written tokens in a vocabulary, remembered."""

    def __init__(self, vocabulary: dict[str, int]):
        self.vocabulary, self.known = vocabulary, {}

    def __call__(self, tokens: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for t in set(tokens).difference(known):
            known[t] = self.vocabulary.get(plain_word(t), 0)
        return np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))


class ToxicityScorer:
    """Applies a model, remembering which number each written token has."""

    def __init__(self, model: ToxicityModel):
        self.model, self.numbers = model, Numbering(model.vocabulary)

    def gains(self, texts: list[str]) -> np.ndarray:
        """Log-likelihood ratio per word, of each whole text and of its most toxic passage."""
        m = self.model
        split = [t.split() for t in texts]
        if not texts:
            return np.zeros((0, 2))
        pause = [0] * PASSAGE_WORDS  # keeps passages and pairs within their text
        right = np.concatenate([np.append(pause, self.numbers(tokens)) for tokens in split])
        size = np.array([len(tokens) for tokens in split])
        begin = np.cumsum(size + PASSAGE_WORDS) - size
        left = np.append(0, right[:-1])
        gain = m.word_gain[right]
        if len(m.pairs):
            code = left * len(m.word_gain) + right
            at = np.minimum(np.searchsorted(m.pairs, code), len(m.pairs) - 1)
            gain = np.where(m.pairs[at] == code, m.pair_gain[at], gain)
        gain[(begin - np.arange(1, PASSAGE_WORDS + 1)[:, None]).ravel()] = 0
        total = np.append(0, np.cumsum(gain))
        passage = np.append(np.zeros(PASSAGE_WORDS - 1), total[PASSAGE_WORDS:] - total[:-PASSAGE_WORDS]) / PASSAGE_WORDS
        whole = (total[begin + size] - total[begin]) / np.maximum(size, 1)
        return np.column_stack([whole, np.maximum.reduceat(passage, begin - 1)])

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.gains(texts) @ self.model.slopes + self.model.offset, -50, 50)))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of all labelled documents that are not held out.

    One in five, by a hash of its id, is ``aside``, for the curve.
    """
    marked = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = marked.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(5)) == 0)
    # Labels grow with the documents, so they are not gathered on the driver to be broadcast.
    return docs.where(~held_out(F.col("doc_id")) & (F.length("text") > 0)).select("doc_id", "text").join(marked.hint("merge"), "doc_id")


def recurring_words(texts: DataFrame) -> dict[str, int]:
    """The words that enough documents of a label hold, numbered from 1."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found[toxic].update({plain_word(t) for t in set(text.split())})
            words = list(found[0] | found[1])
            yield pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.string()), **{n: pa.array([c[w] for w in words], pa.int64()) for n, c in zip(LABELS, found)}
            })

    counts = texts.select("text", "toxic").mapInArrow(spread, "word string, ordinary long, hostile long")
    counts = counts.where("word != ''").groupBy("word").agg(*[F.sum(n).alias(n) for n in LABELS])
    documents = texts.agg(*[F.count_if(F.col("toxic") == k).alias(n) for k, n in enumerate(LABELS)]).first()
    enough = [F.col(n) >= LEAST_SHARE * documents[n] for n in LABELS]
    enough = ((F.col("ordinary") + F.col("hostile")) >= LEAST_DOCUMENTS) & (
        (enough[0] & (F.col("ordinary") > 0)) | (enough[1] & (F.col("hostile") > 0)))
    words = counts.where(enough).select("word").toArrow()["word"].to_pylist()
    return {w: k for k, w in enumerate(sorted(words), 1)}


def pair_counts(texts: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``first, second, ordinary, hostile``: how often each label's documents hold a pair of numbered words.

    Counts are weighted and in parts of an ``OCCURRENCE``.
    """
    shared, n = texts.sparkSession.sparkContext.broadcast(vocabulary), len(vocabulary) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = Numbering(shared.value)
        for batch in batches:
            held, toxic = batch.column("text").to_pylist(), batch.column("toxic").to_pylist()
            for begin, end in bounded_runs(held, RUN_CHARS):
                codes, weights = [], []
                for text, label in zip(held[begin:end], toxic[begin:end]):
                    row = numbers(text.split())
                    codes.append((np.append(0, row[:-1])[: len(row)] * n + row) * 2 + label)
                    weight = max(OCCURRENCE * FULL_WEIGHT_CHARS // max(len(text), FULL_WEIGHT_CHARS), 1)
                    weights.append(np.full(len(row), weight))
                seen, at = np.unique(np.concatenate(codes), return_inverse=True)
                times = np.bincount(at, np.concatenate(weights), len(seen)).astype(np.int64)
                pair, label = seen // 2, seen % 2
                yield pa.RecordBatch.from_pydict({
                    "first": pa.array(pair // n), "second": pa.array(pair % n),
                    "ordinary": pa.array(times * (1 - label)), "hostile": pa.array(times * label),
                })

    found = texts.select("text", "toxic").mapInArrow(count, "first long, second long, ordinary long, hostile long")
    return found.groupBy("first", "second").agg(F.sum("ordinary").alias("ordinary"), F.sum("hostile").alias("hostile"))


def by_word(counts: DataFrame, n: int) -> list[np.ndarray]:
    """The columns after the first, a word's number, as arrays over all ``n`` numbers."""
    table = counts.toArrow()
    out = [np.zeros(n, np.int64) for _ in table.column_names[1:]]
    for values, name in zip(out, table.column_names[1:]):
        values[table.column(0).to_numpy()] = table[name].to_numpy()
    return out


def estimate(texts: DataFrame) -> ToxicityModel:
    """Both language models, from all of ``texts``."""
    vocabulary = recurring_words(texts)
    n = len(vocabulary) + 1
    counts = written(pair_counts(texts, vocabulary), "word-pairs")
    seen = [F.count_if(c >= OCCURRENCE) for c in (F.col("ordinary"), F.col("hostile"), F.col("ordinary") + F.col("hostile"))]
    *context, rights = by_word(counts.groupBy("first").agg(F.sum("ordinary"), F.sum("hostile"), seen[2]), n)
    *follows, lefts = by_word(counts.groupBy("second").agg(*seen), n)
    context = [c / OCCURRENCE for c in context]
    total = context[0] + context[1]
    pooled = lefts + 1.0
    shared = np.clip(DISCOUNT * rights / np.maximum(total, 1), 1e-3, 1.0)
    smaller = min(float(c.sum()) for c in context) / max(float(total.sum()), 1)
    often = counts.where((F.col("ordinary") + F.col("hostile")) * F.lit(smaller) >= LEAST_EXPECTED * OCCURRENCE).toArrow()
    pairs = often["first"].to_numpy() * n + often["second"].to_numpy()
    order = np.argsort(pairs)
    ordinary, hostile = (
        kneser_ney(follows[k], context[k], often[name].to_numpy()[order] / OCCURRENCE, pairs[order], shared, pooled / pooled.sum())
        for k, name in enumerate(LABELS)
    )
    return ToxicityModel(vocabulary, pairs[order], hostile[0] - ordinary[0], hostile[1] - ordinary[1])


def fit_curve(model: ToxicityModel, gains: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Logistic regression on the gain per word of weighted texts, by Newton's method with a little shrinkage."""
    x = np.column_stack([gains, np.ones(len(gains))])
    scale = np.maximum(np.abs(x).max(axis=0, initial=0), 1e-9)
    x, w = x / scale, np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        w = w - np.linalg.solve(hessian, x.T @ (weight * (p - toxic)) + 0.01 * w)
    model.slopes, model.offset = w[:2] / scale[:2], float(w[2] / scale[2])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = DOCUMENTS_PER_LABEL) -> ToxicityModel:
    """Train on all labelled documents that are not held out; the curve on ``per_label`` of each label at most."""
    texts = written(labelled_texts(docs, labels), "labelled")
    model = estimate(texts.where("NOT aside"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(shared.value)
        for batch in batches:
            held = batch.column("text").to_pylist()
            found = np.concatenate([scorer.gains(held[b:e]) for b, e in bounded_runs(held, RUN_CHARS)] or [np.zeros((0, 2))])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, found.T.copy())], ["toxic", "whole", "passage"])

    aside = texts.where("aside")
    full = {r["toxic"]: r["count"] for r in aside.groupBy("toxic").count().collect()}
    sample = labelled_sample(aside, "toxic", per_label).select("text", "toxic")
    rows = sample.mapInArrow(gains, "toxic int, whole double, passage double").toArrow()
    toxic, whole, passage = (rows[c].to_numpy() for c in ("toxic", "whole", "passage"))
    order = np.lexsort((passage, whole, toxic))  # sums do not depend on how rows arrive
    drawn = np.bincount(toxic, minlength=2)
    weight = np.array([full.get(k, 0) / max(drawn[k], 1) for k in (0, 1)])[toxic]
    return fit_curve(model, np.column_stack([whole, passage])[order], toxic[order], weight[order])


_scorers: dict[int, ToxicityScorer] = {}


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1: toxic).

    Null and empty texts get the score of a text that speaks for neither class.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, key = shared.value, id(shared.value)
        if key not in _scorers or _scorers[key].model is not model:
            _scorers.clear()
            _scorers[key] = ToxicityScorer(model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            scores = np.concatenate(
                [_scorers[key].scores(texts[b:e]) for b, e in bounded_runs(texts, RUN_CHARS)] or [np.zeros(0)]
            )
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "score": pa.array(scores),
                "predicted": pa.array((scores >= toxic_from).astype(np.int32)),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every stored document, with the documents held out of training marked."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
