"""From raw documents to a mixed, encoded training corpus.

Each stage takes the documents that the stage before it kept and returns those to
go on with, in the columns of ``documents``; mixing adds ``slot``, by which the
mixture is read in order, and the last stage the token ids.
Stages are written to the shared work folder in between, so each starts from a
stored table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelstream.llm.exact_dedup import find_exact_duplicates
from channelstream.llm.language_id import fit_languages, identify
from channelstream.llm.mixing import mix
from channelstream.llm.near_duplicates import find_near_duplicates
from channelstream.llm.pieces import default_model, encode_texts
from channelstream.llm.tables import read_table, written


def with_places(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, and ``place``, where it is stored; rows that no file holds yet are written first."""
    columns = F.struct("*").alias("row"), F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    try:
        return docs.select(*columns)
    except AnalysisException:
        return written(docs, "rows").select(*columns)


def told_apart(placed: DataFrame) -> DataFrame:
    """``doc_id, text``, with the place as a part of the id: ids may repeat or be null, and null ones come last."""
    doc_id = F.col("row.doc_id")
    return placed.select(F.struct(doc_id.isNull().alias("missing"), doc_id.alias("id"), "place").alias("doc_id"), "row.text")


def without(placed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``placed`` that are not among those dropped, whose ids are told apart."""
    return placed.join(dropped.select("doc_id.place"), "place", "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: those without a letter, or of a kind never seen."""
    rows = docs.select(F.struct("*").alias("row"), "text")  # whatever columns they have besides
    return identify(rows, fit_languages(docs)).where("accepted").select("row.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, keep the longest."""
    placed = with_places(docs)
    return without(placed, find_exact_duplicates(told_apart(placed)).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that hang together by similarity, keep the one with the smallest id."""
    placed = with_places(docs)
    return without(placed, find_near_duplicates(told_apart(placed)).where("doc_id != class_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``slot`` in the mixture, and store documents in that order.

    A reader of several files may take them in any order, so the order is kept in the column.
    """
    order = ["slot", F.xxhash64(F.col("doc_id"))]
    columns = [c for c in docs.columns if c != "slot"]
    return mix(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(*columns, "slot")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids, in ``piece_ids``."""
    return encode_texts(docs, default_model())


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("ngram_jaccard", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
