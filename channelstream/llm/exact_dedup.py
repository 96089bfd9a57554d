"""Exact duplicates by deterministic block naming, in DataFrame functions only.

Texts are compared without white space. Each is cut into blocks of a fixed size;
equal blocks get the same integer name and different blocks different ones. Then
neighbouring names are joined in pairs and each distinct pair is named in turn,
until a document is left with one name. Two documents share their last name
exactly if their texts are equal: names stand for contents, not for hashes, so
they cannot collide.

Names follow from sorting the distinct blocks (or pairs) within a fixed number of
partitions, so a task that runs again gives the same ones. Distinct blocks are
gathered before the shuffle; a block that a third of all documents hold is one
row of the table of names. Groups are stored before documents are joined to them, so
that adaptive execution splits the join where one group holds many documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, written

BLOCK_BYTES = 4096

# The characters that do not count: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def without_white_space(text: Column) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def named(rows: DataFrame, content: list[str]) -> DataFrame:
    """``rows`` with ``name``: one integer for each distinct combination of ``content``."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = (
        rows.select(*content).distinct().repartition(partitions, *content).sortWithinPartitions(*content)
        .withColumn("name", F.monotonically_increasing_id())
    )
    return rows.join(names, content)


def identities(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row, identity`` for rows of ``row, content`` (binary); no two values of ``row`` may be equal.

    The identity is a pair of integers: how often names were paired, and the name
    that was left.
    """
    blocks = texts.select(
        "row",
        F.ceil(F.greatest(F.octet_length("content"), F.lit(1)) / block_bytes).alias("blocks"), "content",
    ).select("row", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("at"), "content")
    blocks = blocks.select(
        "row", "blocks", "at", F.substring("content", (F.col("at") * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("block")
    )
    level, done = 0, []
    names = written(named(blocks, ["block"]).drop("block"), "block-names")
    while True:
        done.append(names.where("blocks = 1").select("row", F.struct(F.lit(level).alias("pairings"), "name").alias("identity")))
        names = names.where("blocks > 1")
        if names.isEmpty():
            return reduce(DataFrame.unionByName, done)
        pairs = names.groupBy("row", "blocks", F.expr("at div 2").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        level += 1
        names = written(
            named(pairs, ["left", "right"]).select("row", F.expr("(blocks + 1) div 2").alias("blocks"), "at", "name"), "pair-names"
        )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the smallest ``doc_id``. A
    null text counts as empty, and all texts without content are equal. Of rows
    that repeat the same ``doc_id`` with equal texts, each is reported as kept.
    """
    content = without_white_space(F.col("text")).cast("binary")
    texts = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), content.alias("content"))
    row = F.struct(F.monotonically_increasing_id().alias("number"), "doc_id", "n_chars", F.unhex(F.sha2("content", 256)).alias("sha256"))
    found = identities(texts.select(row.alias("row"), "content"), block_bytes).select("row.*", "identity")
    groups = written(found.groupBy("identity").agg(
        F.min(F.struct(-F.col("n_chars"), "doc_id"))["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    ), "groups")
    return found.join(groups, "identity").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored documents have equal texts, and which of them stays."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents"))
