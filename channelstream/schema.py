"""Fixed record layouts.

Every message becomes one *envelope*: five columns in a fixed order. The
envelope carries no key and no ordering; timetokens may repeat.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Envelope column names, in record order.
ENVELOPE_COLUMNS = ("channel", "timetoken", "publisher", "payload", "subscription")

# The envelope as declared: timetoken is required, the rest may be null.
ENVELOPE = StructType(
    [
        StructField("channel", StringType(), True),
        StructField("timetoken", LongType(), False),
        StructField("publisher", StringType(), True),
        StructField("payload", StringType(), True),
        StructField("subscription", StringType(), True),
    ]
)

# The same columns as file readers hand them out: every column nullable, so a
# missing timetoken is caught by value (see ``to_envelope``) rather than by type.
ENVELOPE_READ = StructType([StructField(f.name, f.dataType, True) for f in ENVELOPE.fields])

# Stored message log: the envelope plus the arrival stamp.
LOG = StructType(ENVELOPE_READ.fields + [StructField("received_at", TimestampType(), True)])

# Raw connector fetch records, one per record of one attempt of one fetch.
FETCHES = StructType(
    [
        StructField("fetch_id", LongType(), True),
        StructField("reference_name", StringType(), True),
        StructField("attempt", IntegerType(), True),
        StructField("seq", IntegerType(), True),
        StructField("channel", StringType(), True),
        StructField("timetoken", LongType(), True),
        StructField("publisher", StringType(), True),
        StructField("payload", StringType(), True),
        StructField("subscription", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
    ]
)

# Connector option sets as stored, one row per configured source.
CONFIGS = StructType(
    [
        StructField("config_id", LongType(), True),
        StructField("reference_name", StringType(), True),
        StructField("channels", StringType(), True),
        StructField("subscriber_key", StringType(), True),
        StructField("secure", BooleanType(), True),
        StructField("reconnection_policy", StringType(), True),
        StructField("connection_timeout", IntegerType(), True),
        StructField("max_reconnect_attempts", IntegerType(), True),
        StructField("subscribe_timeout", IntegerType(), True),
        StructField("cipher_key", StringType(), True),
        StructField("use_proxy", BooleanType(), True),
        StructField("proxy_type", StringType(), True),
        StructField("proxy_hostname", StringType(), True),
        StructField("proxy_port", IntegerType(), True),
        StructField("proxy_username", StringType(), True),
        StructField("proxy_password", StringType(), True),
        StructField("schema", StringType(), True),
        StructField("updated_at", TimestampType(), True),
    ]
)

# History of committed consumer positions.
OFFSETS = StructType(
    [
        StructField("commit_id", LongType(), True),
        StructField("reference_name", StringType(), True),
        StructField("channel", StringType(), True),
        StructField("last_timetoken", LongType(), True),
        StructField("committed_at", TimestampType(), True),
    ]
)

# Channel-group membership.
MEMBERS = StructType(
    [
        StructField("group_name", StringType(), True),
        StructField("channel", StringType(), True),
    ]
)

# Connector output: the envelope plus where each record came from. A record
# without a timetoken keeps a null here and is routed to quarantine downstream.
CONNECTOR = StructType(
    ENVELOPE_READ.fields
    + [
        StructField("fetch_id", LongType(), True),
        StructField("seq", IntegerType(), True),
        StructField("attempt", IntegerType(), True),
    ]
)
