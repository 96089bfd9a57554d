import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from channelstream.llm.exact_dedup import find_exact_duplicates

LONG = "lorem ipsum dolor " * 4000
ROWS = [
    (1, "a b"), (2, "ab"), (3, "a\tb \n"), (4, None), (5, ""), (6, " \x0b\x0c\r"), (7, LONG), (8, LONG + "x"), (9, LONG.replace(" ", "")),
    (10, "x" + LONG), (11, "é é"), (12, "éé"), (13, "é  é"), (14, "ba"), (15, "abab"), (16, "ab ab"), (17, "aba"),
    (18, "A b"), (-5, "a b"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        (doc_id, min(members)[1], len(members), doc_id == min(members)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, members in groups.items() for _, doc_id in members
    }


@pytest.mark.parametrize("block_bytes", [1, 3, 4096])
def test_equals_brute_force(spark, block_bytes):
    rows = [r for r in ROWS if block_bytes > 100 or len(r[1] or "") < 100]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("name", "row", "blocks", "identity")})
    got = find_exact_duplicates(df, block_bytes).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(1, LONG), (1, LONG), (None, "b")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in find_exact_duplicates(df).collect()) == [
        ("1", 2, True), ("1", 2, True), ("None", 1, True)]
    assert find_exact_duplicates(df.limit(0)).count() == 0
