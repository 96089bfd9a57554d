"""Joins that meet one very large group of copies are split over several tasks."""

import pytest

from channelstream.llm.exact_dedup import find_exact_duplicates
from channelstream.llm.web_archive import plan_records

# Small limits, so that a small table shows what a large one would.
SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_limits(spark):
    before = {name: spark.conf.get(name, None) for name in SMALL}
    for name, value in SMALL.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_half_of_all_rows_in_one_group(spark, small_limits):
    # Long ids and addresses, since equal rows would shrink to almost nothing in a shuffle.
    rows = spark.range(20_000).repartition(8).selectExpr("id", "IF(id % 2 = 0, 'the same', concat('text ', id)) AS text")
    for found, kept in (
        (find_exact_duplicates(rows.selectExpr("sha2(string(id), 256) AS doc_id", "text")), "kept"),
        (plan_records(rows.selectExpr("id AS page_id", "sha2(string(id), 256) AS url", "text AS html")), "refers_to IS NULL"),
    ):
        kept = found.selectExpr("*", f"{kept} AS stays").collect()
        assert len(kept) == 20_000 and sum(r.stays for r in kept) == 10_001
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
