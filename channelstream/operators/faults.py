"""Fault episodes of devices, from their telemetry.

A device is faulty at a timetoken if any of its readings there says that it is not ok. A
fault lasts from the first of a run of faulty timetokens to the device's next healthy one.
All timetokens between two healthy ones share the healthy one before them, so one
running maximum tells the episodes apart, and one aggregation sums each up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordered import prefix_aggregate
from .payloads import readings


def device_faults(messages: DataFrame) -> DataFrame:
    """One row per fault: ``publisher, start_timetoken, recovered_timetoken, n_faulty``.

    ``n_faulty`` counts the distinct faulty timetokens. ``recovered_timetoken`` is null while
    the fault lasts. Readings count over all channels, in any order, repeated or not.
    """
    moments = readings(messages).groupBy("publisher", "timetoken").agg((~F.bool_and("ok")).alias("faulty"))
    healthy = F.when(~F.col("faulty"), F.col("timetoken"))
    since = prefix_aggregate(moments, ["publisher"], "timetoken", healthy, "max", "since")
    return since.groupBy("publisher", "since").agg(
        F.min(F.when(F.col("faulty"), F.col("timetoken"))).alias("start_timetoken"),
        F.min(healthy).alias("recovered_timetoken"),
        F.count_if("faulty").alias("n_faulty"),
    ).where("n_faulty > 0").drop("since")
