"""Language identification with hashed subword embeddings.

A text's vector is the mean of the embeddings of all its words' character
n-grams, hashed into a fixed number of buckets; a linear softmax over it gives
the languages' probabilities. Embeddings and weights are trained by stochastic
gradient descent on a bounded sample of labelled documents. Part of the sample is
set aside to calibrate the probabilities (a temperature) and the score below
which a prediction is rejected.

Since mean and weights are linear, each distinct word contributes fixed scores,
which a task computes once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .tables import bounded_runs, held_out, labelled_sample, read_table

UNDETERMINED = "und"

# Size of the training sample: documents of each language, and the longest ones taken.
DOCUMENTS_PER_LANGUAGE = 2_000
LONGEST_SAMPLED = 20_000

BUCKETS = 1 << 16
DIMENSIONS = 16
LONGEST_GRAM = 5

# Training reads documents in segments of so many words.
SEGMENT_WORDS = 25
SEGMENTS_PER_DOCUMENT = 4
EPOCHS = 3
LEARNING_RATE = 2.0

# Of the calibration documents that are predicted rightly, this share may be rejected,
# and a prediction surer than MOST_NEEDED never is.
REJECTED_SHARE = 0.001
MOST_NEEDED = 0.5

REMEMBERED_WORDS = 500_000
RUN_CHARS = 4_000_000

# Words whose n-grams are looked up at once.
WORDS_AT_ONCE = 10_000


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subword_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of ``<word>``, word by word, and their number per word."""
    marked = [f"<{w}>" for w in words]
    size = np.array([len(w) for w in marked])
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), size)
    left = np.repeat(np.cumsum(size), size) - np.arange(len(codes))
    value, grams, owners = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        value[: len(codes) - n + 1] = value[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1 :]
        inside = left >= n
        mixed = (value[inside] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        grams.append((mixed >> np.uint64(40)) % np.uint64(BUCKETS))
        owners.append(word[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(grams)[order].astype(np.int64), np.bincount(owner, minlength=len(words))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # [bucket, language]: embedding times weights
    bias: np.ndarray
    temperature: float = 1.0
    needed: float = 0.0


class Identifier:
    """Applies a model, remembering the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.totals = np.zeros((0, len(self.model.languages) + 1))

    def logits(self, texts: list[str]) -> np.ndarray:
        """Uncalibrated scores of texts that hold a word each."""
        split = [t.split() for t in texts]
        distinct = set().union(*split)
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = list(distinct)
        found = [self.totals]
        for begin in range(0, len(new), WORDS_AT_ONCE):
            grams, count = subword_buckets(new[begin : begin + WORDS_AT_ONCE])
            sums = np.add.reduceat(self.model.scores[grams], np.cumsum(count) - count)
            found.append(np.column_stack([sums, count]))
        self.known.update(zip(new, range(len(self.totals), len(self.totals) + len(new))))
        self.totals = np.vstack(found)
        n = [len(ws) for ws in split]
        at = np.fromiter((self.known[w] for ws in split for w in ws), np.int64, sum(n))
        totals = np.add.reduceat(self.totals[at], np.cumsum(n) - n)
        return totals[:, :-1] / totals[:, -1:] + self.model.bias

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the calibrated probability that it is right."""
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        readable = [i for i, t in enumerate(texts) if has_letter(t)]
        if readable:
            p = softmax(self.logits([texts[i] for i in readable]) / self.model.temperature)
            scores[readable] = p.max(axis=1)
            for i, best in zip(readable, p.argmax(axis=1)):
                languages[i] = self.model.languages[best]
        return languages, scores


def train(texts: list[str], labels: list[str], seed: int = 1) -> LanguageModel:
    """Fit a model; every fifth text serves for calibration only."""
    languages, y = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(seed)
    fitted = [i for i in range(len(texts)) if i % 5] or list(range(len(texts)))
    segments, targets = [], []
    for i in fitted:
        words = texts[i].split()
        starts = range(0, max(len(words), 1), SEGMENT_WORDS)
        for s in rng.choice(starts, min(SEGMENTS_PER_DOCUMENT, len(starts)), replace=False):
            if segment := words[s : s + SEGMENT_WORDS]:
                segments.append(subword_buckets(segment)[0].astype(np.uint16))  # as many values as buckets
                targets.append(y[i])
    embedding = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, step = EPOCHS * max(len(segments), 1), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(segments)):
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            grams = segments[i]
            mean = embedding[grams].mean(axis=0)
            error = softmax(mean @ weights + bias)
            error[targets[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            embedding[grams] -= rate / len(grams) * back
    model = LanguageModel([str(x) for x in languages], embedding @ weights, bias)
    return calibrate(model, [t for i, t in enumerate(texts) if i % 5 == 0], y[::5])


def calibrate(model: LanguageModel, texts: list[str], y: np.ndarray) -> LanguageModel:
    """Choose the temperature of least log loss, then the score that a prediction needs."""
    usable = [i for i, t in enumerate(texts) if has_letter(t)]
    if usable:
        logits, y = Identifier(model).logits([texts[i] for i in usable]), y[usable]
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        p = softmax(logits / model.temperature)
        right = p.max(axis=1)[p.argmax(axis=1) == y]
        if len(right):
            model.needed = float(min(MOST_NEEDED, np.quantile(right, REJECTED_SHARE)))
    return model


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Train on labelled documents that are not held out: a bounded sample of each language."""
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    labelled = labelled.where(F.length("text").between(1, LONGEST_SAMPLED)).select("doc_id", "lang", "text")
    rows = sorted(labelled_sample(labelled, "lang", per_language).collect(), key=lambda r: (str(r.doc_id), r.text))
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, from the text alone.

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted; nor is any text if the model has no language. Columns of these
    names in ``docs`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "accepted")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, identifier = shared.value, Identifier(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for begin, end in bounded_runs(texts, RUN_CHARS) if model.languages else ():
                languages[begin:end], scores[begin:end] = identifier.predict(texts[begin:end])
            accepted = [lang != UNDETERMINED and s >= model.needed for lang, s in zip(languages, scores)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages), pa.array(scores), pa.array(accepted, pa.bool_())],
                [*batch.schema.names, "lang_pred", "score", "accepted"],
            )

    schema = StructType(docs.schema.fields + [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())
    ])
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every stored document, with the documents held out of training marked."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
