"""Every query that has a SQL statement of its result matches it, on normal and odd tables."""

import pytest

from channelstream.operators import activity, fetches, groups, offsets
from channelstream.plans import batch, streams

from .conftest import assert_same, data_dir, duck

STREAM_CASES = {
    "subscribe_stream": (streams.subscribe_stream, streams.SUBSCRIBE_STREAM_SQL),
    "land_messages": (streams.land_messages, batch.ENVELOPE_PROJECTION_SQL),
    "channel_groups": (streams.channel_groups, groups.CHANNEL_GROUPS_SQL),
    "channel_minute_counts": (streams.channel_minute_counts, activity.CHANNEL_MINUTE_COUNTS_SQL),
    "connector_stream": (streams.connector_stream, fetches.CONNECTOR_STREAM_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_query_matches_sql(spark, tables, name):
    job, sql = STREAM_CASES[name]
    tables_dir = data_dir(tables)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
