"""Spelling variants: words that differ by one letter, grouped under their commonest form.

Two words are near if one inserted, deleted or replaced character turns one into the
other. They are found with asymmetric chunks: one word contributes its two halves, the
other its parts that can meet them. A single edit leaves one half as it is. The first
half then keeps its place, the second keeps its place or moves by one, as the lengths
tell. So the join is on a half, its place and the length, and each pair that it yields
is verified by its edit distance.

A word's form is its commonest near word, if that is clearly commoner. Following forms
leads to the root; since counts at least double with each step, the way is short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import bounded_runs, written

# Letters of words: ASCII ones and the block from U+00C0 to U+00FF.
RUN = re.compile("[A-Za-zÀ-ÿ]+")

SHORTEST = 5
LEAST = 3

# A form is at least so many times as common as the word.
COMMONER = 2

RUN_CHARS = 4_000_000


def plain(text: str) -> str:
    """``text`` with A to Z, and no other letters, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for begin, end in bounded_runs(texts, RUN_CHARS):
                found = Counter()
                for text in texts[begin:end]:
                    found.update(RUN.findall(plain(text)))
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all ordered pairs of near words in a table of distinct ``word, n``."""
    size, half = F.length("word"), F.expr("length(word) div 2")
    halves = words.select("word", size.alias("size"), F.posexplode(F.array(
        F.substring("word", F.lit(1), half), F.substring("word", half + 1, size - half)
    )).alias("place", "part"))
    # What the halves of a word that is one shorter, as long or one longer would be in this one.
    others = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*[
        F.struct((size + more).alias("size"), F.lit(place).alias("place"), part.alias("part"))
        for more in (-1, 0, 1)
        for place, part in enumerate((
            F.substring("word", F.lit(1), F.call_function("div", size + more, F.lit(2)).cast("int")),
            F.right("word", (size + more - F.call_function("div", size + more, F.lit(2))).cast("int")),
        ))
    ])).alias("other")).select("near", "near_n", "other.*")
    met = halves.join(others, ["size", "place", "part"])
    middle = F.expr("size div 2")
    begins_alike = F.substring("word", F.lit(1), middle) == F.substring("near", F.lit(1), middle)
    once = (F.col("place") == 0) | ~begins_alike  # pairs that agree in both halves meet twice
    return met.where(once & (F.levenshtein("word", "near", 1) == 1)).select("word", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for a table of ``word, form``; each round doubles the length of the way that is followed."""
    ways = written(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = written(ways.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "ways")
        ways = longer.select("word", "root")
        if longer.where("beyond IS NOT NULL").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of enough letters that occurs often enough.

    ``n_near`` counts the near words. Ties for the form go to the first in the order of
    code points. A word without a form is its own root. A null text has no words; repeated
    rows count as often as they occur, and other columns are ignored.
    """
    counted = count_words(docs).where((F.length("word") >= shortest) & (F.col("n") >= least))
    words = written(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= F.col("n") * COMMONER
    formed = written(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ), "forms")
    found = roots(formed.where("form IS NOT NULL"))
    return formed.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
