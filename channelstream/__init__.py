"""channelstream: publish/subscribe channel messages as Spark DataFrames.

Messages become fixed five-column envelopes (channel, timetoken, publisher,
payload, subscription), read from a stored log or a pluggable connector, in
batch or as a stream. Everything else is ordinary Spark.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run inside tasks (pandas UDFs, the
# connector's reader) travel with the task by value, so executors can run them
# without the package being installed there.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

from .functions.channels import parse_channel_list
from .functions.timetoken import event_time, to_timetoken, with_event_time
from .operators.envelope import select_channels, start_after, time_range, to_envelope
from .operators.groups import subscribe_groups
from .schema import ENVELOPE, ENVELOPE_COLUMNS
from .sources.log import subscribe
from .streaming.ingest import ingest, land, read_landed

__all__ = [
    "ENVELOPE",
    "ENVELOPE_COLUMNS",
    "event_time",
    "ingest",
    "land",
    "parse_channel_list",
    "read_landed",
    "select_channels",
    "start_after",
    "subscribe",
    "subscribe_groups",
    "time_range",
    "to_envelope",
    "to_timetoken",
    "with_event_time",
]
