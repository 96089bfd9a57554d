"""Per-channel and per-publisher activity over a message log.

Every report here is an aggregate with map-side partial aggregation: a hot
channel or publisher is reduced inside each input partition before anything
shuffles, so a key holding a third of all rows costs one partial row per
partition. Reports that need an order inside a key (positions, gaps, sessions,
late arrivals) use ``ordered.prefix_aggregate``, which spreads a hot key over
range partitions instead of sending it to one task.

All times derive from timetokens by integer arithmetic and are truncated in
microseconds, so results do not depend on the session time zone.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables named
like the stored ones; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import looks_like_object, strict_json_object
from ..functions.timetoken import event_micros
from ..schema import ENVELOPE_COLUMNS
from .ordered import dense_position, prefix_aggregate, previous_value

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# A silence longer than this on a channel is reported as a gap.
GAP_MICROS = MICROS_PER_HOUR
# Activity separated by more than this starts a new publisher session.
SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE
# Event-time watermark delay used to decide which arrivals are late.
WATERMARK_DELAY_MICROS = 10 * MICROS_PER_MINUTE
# A delivery slower than this counts as late in the latency report (ms).
LATE_DELIVERY_MS = 300_000
# A row received more than this after origination counts as late per day.
LATE_ARRIVAL_MICROS = 5 * MICROS_PER_MINUTE
# A publisher is heavy from this share of all messages (percent).
HEAVY_PUBLISHER_PERCENT = 1


def _div(c: Column, d: int) -> Column:
    return F.call_function("div", c, F.lit(d))


def _floor_time(micros: Column, unit: int) -> Column:
    """Truncate to a whole UTC unit, in microseconds, as a timestamp."""
    return F.timestamp_micros(_div(micros, unit) * F.lit(unit))


def delay_micros() -> Column:
    """Arrival minus origination, in microseconds (may be negative)."""
    return F.unix_micros(F.col("received_at")) - event_micros("timetoken")


# ---------------------------------------------------------------- distinct counts

DISTINCT_PUBLISHERS_SQL = """
SELECT channel, count(DISTINCT publisher) AS n_publishers, count(*) AS n_messages
FROM channel_log GROUP BY channel
"""


def distinct_publishers(log: DataFrame) -> DataFrame:
    """Exact distinct non-null publishers and row count per channel (null channel included)."""
    return log.groupBy("channel").agg(
        F.count_distinct("publisher").alias("n_publishers"), F.count(F.lit(1)).alias("n_messages")
    )


# Relative standard deviation of the distinct-count sketch: 1% keeps a 5% error
# bound at five standard deviations, and small counts exact.
APPROX_DISTINCT_RSD = 0.01


def distinct_publishers_approx(log: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct publishers per channel; rows counted exactly.

    The sketch has a fixed size per channel and merges partially, so the cost no
    longer depends on how many publishers a channel has.
    """
    return log.groupBy("channel").agg(
        F.approx_count_distinct("publisher", rsd).alias("n_publishers_est"),
        F.count(F.lit(1)).alias("n_messages"),
    )


# ---------------------------------------------------------------- heavy hitters

HEAVY_PUBLISHERS_SQL = """
SELECT publisher, count(*) AS n_messages_est
FROM channel_log WHERE publisher IS NOT NULL GROUP BY publisher
HAVING count(*) * 100 >= 1 * (SELECT count(*) FROM channel_log)
"""


def heavy_publishers(log: DataFrame, percent: int = HEAVY_PUBLISHER_PERCENT) -> DataFrame:
    """Publishers sending at least ``percent`` % of all messages, with their counts.

    The per-publisher count is a partially aggregated group-by, so it is exact at
    no more cost than a sketch; the total is a scalar subquery. The comparison is
    integer arithmetic.
    """
    total = log.agg(F.count(F.lit(1))).scalar()
    counts = log.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_messages_est")
    )
    return counts.where(F.col("n_messages_est") * F.lit(100) >= total * F.lit(percent))


# ---------------------------------------------------------------- latest and top

LATEST_PER_CHANNEL_SQL = """
SELECT l.channel, l.timetoken, l.publisher, l.payload, l.subscription
FROM channel_log l
JOIN (SELECT channel, max(timetoken) AS m FROM channel_log GROUP BY channel) x
  ON l.channel IS NOT DISTINCT FROM x.channel AND l.timetoken = x.m
"""


def latest_per_channel(log: DataFrame) -> DataFrame:
    """Every message carrying its channel's greatest timetoken; ties and repeats all kept.

    The per-channel maximum is a small aggregate; the log is semi-joined to it on
    (channel, timetoken), a key that does not concentrate a hot channel.
    """
    heads = log.groupBy("channel").agg(F.max("timetoken").alias("__head")).select(
        F.col("channel").alias("__head_channel"), "__head"
    )
    cond = F.col("channel").eqNullSafe(F.col("__head_channel")) & (F.col("timetoken") == F.col("__head"))
    return log.join(heads, cond, "left_semi").select(*ENVELOPE_COLUMNS)


TOP_CHANNELS_SQL = """
WITH c AS (SELECT channel, count(*) AS n FROM channel_log WHERE channel IS NOT NULL GROUP BY channel)
SELECT channel, n_messages, rank FROM (
  SELECT channel, n AS n_messages, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM c
) WHERE rank <= 10
"""


def top_channels(log: DataFrame, k: int = 10) -> DataFrame:
    """Channels ranked by message count, rank = 1 + channels with strictly more; rank <= k.

    A distributed top-k (``orderBy().limit(k)`` keeps k rows per partition) finds
    the k largest counts. Every count at or above the k-th is among them, so the
    ranks come from those k rows and join back, broadcast, to all channels whose
    count is one of them: ties at the boundary are all returned.
    """
    counts = log.where(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    top = counts.orderBy(F.col("n_messages").desc()).limit(k).select("n_messages")
    # At most k rows: ranking them in one window is free.
    ranks = top.withColumn("rank", F.rank().over(Window.orderBy(F.col("n_messages").desc())).cast("int")).distinct()
    return counts.join(F.broadcast(ranks), "n_messages").select("channel", "n_messages", "rank")


# ---------------------------------------------------------------- payloads

PAYLOAD_KINDS_SQL = None  # DuckDB's JSON reader is not the strict RFC 8259 check used here.


def payload_kinds(log: DataFrame) -> DataFrame:
    """Per channel, rows whose payload is null, empty, one JSON object, or other text.

    Spark evaluates a Python UDF on every row of its input, even inside a
    conditional, so the rows that could be an object (JVM prefilter) are split
    off and only they are sent to the strict parser; the rest are classified
    in the JVM. Both halves meet again in one partial aggregation.
    """
    p = F.col("payload")
    flagged = log.select("channel", "payload", looks_like_object(p).alias("__cand"))
    candidates = flagged.where(F.col("__cand")).select(
        "channel", F.lit(False).alias("__null"), F.lit(False).alias("__empty"),
        strict_json_object(p).alias("__obj"),
    )
    rest = flagged.where(~F.coalesce(F.col("__cand"), F.lit(False))).select(
        "channel", p.isNull().alias("__null"), F.coalesce(p == F.lit(""), F.lit(False)).alias("__empty"),
        F.lit(False).alias("__obj"),
    )
    return (
        candidates.unionByName(rest)
        .groupBy("channel")
        .agg(
            F.count(F.when(F.col("__null"), 1)).alias("n_null"),
            F.count(F.when(F.col("__empty"), 1)).alias("n_empty"),
            F.count(F.when(F.col("__obj"), 1)).alias("n_json_object"),
            F.count(F.when(~F.col("__null") & ~F.col("__empty") & ~F.col("__obj"), 1)).alias("n_other"),
        )
    )


PAYLOAD_SIZES_SQL = """
SELECT channel, count(payload) AS n_payloads,
       coalesce(sum(strlen(payload)), 0) AS total_bytes,
       coalesce(max(strlen(payload)), 0) AS max_bytes,
       coalesce(max(length(payload)), 0) AS max_chars
FROM channel_log GROUP BY channel
"""


def payload_sizes(log: DataFrame) -> DataFrame:
    """Per channel: non-null payloads, total and largest UTF-8 bytes, largest code-point length."""
    b = F.octet_length("payload")
    return log.groupBy("channel").agg(
        F.count("payload").alias("n_payloads"),
        F.coalesce(F.sum(b), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.coalesce(F.max(b), F.lit(0)).cast("bigint").alias("max_bytes"),
        F.coalesce(F.max(F.char_length("payload")), F.lit(0)).cast("bigint").alias("max_chars"),
    )


# ---------------------------------------------------------------- publishers

PUBLISHER_CHANNELS_SQL = """
SELECT publisher, count(*) AS n_messages, count(DISTINCT channel) AS n_channels,
       min(timetoken) AS first_timetoken, max(timetoken) AS last_timetoken
FROM channel_log WHERE publisher IS NOT NULL GROUP BY publisher
"""


def publisher_channels(log: DataFrame) -> DataFrame:
    """Each publisher's messages, distinct channels reached and timetoken range."""
    return log.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("channel").alias("n_channels"),
        F.min("timetoken").alias("first_timetoken"),
        F.max("timetoken").alias("last_timetoken"),
    )


# ---------------------------------------------------------------- ordered replay

CHANNEL_ORDER_SQL = """
SELECT channel, timetoken, publisher, payload, subscription,
       dense_rank() OVER (PARTITION BY channel ORDER BY timetoken) AS position
FROM channel_log
"""


def channel_order(log: DataFrame) -> DataFrame:
    """Every message with the dense rank of its timetoken within its channel.

    Ranks are computed once per distinct (channel, timetoken), spread over range
    partitions, then joined back to the messages on that pair.
    """
    tokens = log.select("channel", "timetoken").distinct()
    ranked = dense_position(tokens, ["channel"], "timetoken", "position").select(
        F.col("channel").alias("__rank_channel"), F.col("timetoken").alias("__rank_token"), "position"
    )
    cond = F.col("channel").eqNullSafe(F.col("__rank_channel")) & (F.col("timetoken") == F.col("__rank_token"))
    return log.join(ranked, cond, "inner").select(*ENVELOPE_COLUMNS, "position")


CHANNEL_GAPS_SQL = """
WITH t AS (SELECT DISTINCT channel, timetoken // 10 AS us FROM channel_log WHERE channel IS NOT NULL),
p AS (SELECT channel, us, lag(us) OVER (PARTITION BY channel ORDER BY us) AS prev FROM t)
SELECT channel, make_timestamp(prev) AS gap_start, make_timestamp(us) AS gap_end, us - prev AS gap_micros
FROM p WHERE us - prev > 3600000000
"""


def channel_gaps(log: DataFrame, gap_micros: int = GAP_MICROS) -> DataFrame:
    """Silences longer than ``gap_micros`` between consecutive distinct event times of a channel."""
    times = log.where(F.col("channel").isNotNull()).select(
        "channel", event_micros("timetoken").alias("__us")
    ).distinct()
    with_prev = previous_value(times, ["channel"], "__us", "__prev")
    gaps = with_prev.where(F.col("__us") - F.col("__prev") > F.lit(gap_micros))
    return gaps.select(
        "channel",
        F.timestamp_micros("__prev").alias("gap_start"),
        F.timestamp_micros("__us").alias("gap_end"),
        (F.col("__us") - F.col("__prev")).alias("gap_micros"),
    )


PUBLISHER_SESSIONS_SQL = """
WITH t AS (SELECT publisher, timetoken // 10 AS us, channel FROM channel_log WHERE publisher IS NOT NULL),
d AS (SELECT DISTINCT publisher, us FROM t),
f AS (SELECT publisher, us,
             CASE WHEN lag(us) OVER (PARTITION BY publisher ORDER BY us) IS NULL
                    OR us - lag(us) OVER (PARTITION BY publisher ORDER BY us) > 1800000000
                  THEN 1 ELSE 0 END AS is_start FROM d),
s AS (SELECT publisher, us, max(CASE WHEN is_start = 1 THEN us END)
        OVER (PARTITION BY publisher ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_us FROM f)
SELECT t.publisher, make_timestamp(s.start_us) AS session_start,
       make_timestamp(max(t.us) + 1800000000) AS session_end,
       count(*) AS n_messages, count(DISTINCT t.channel) AS n_channels
FROM t JOIN s ON t.publisher = s.publisher AND t.us = s.us
GROUP BY t.publisher, s.start_us
"""


def publisher_sessions(log: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Activity sessions per publisher, split where silence exceeds ``gap_micros``.

    A session ends ``gap_micros`` after its last message. Session starts are
    found on distinct event times (previous value, then a running maximum of the
    starts), both spread over range partitions, then messages join back.
    """
    rows = log.where(F.col("publisher").isNotNull()).select(
        "publisher", "channel", event_micros("timetoken").alias("__us")
    )
    times = rows.select("publisher", "__us").distinct()
    with_prev = previous_value(times, ["publisher"], "__us", "__prev")
    marked = with_prev.withColumn(
        "__start_mark",
        F.when(
            F.col("__prev").isNull() | (F.col("__us") - F.col("__prev") > F.lit(gap_micros)), F.col("__us")
        ),
    )
    starts = prefix_aggregate(marked, ["publisher"], "__us", "__start_mark", "max", "__start", inclusive=True)
    starts = starts.select(F.col("publisher").alias("__s_pub"), F.col("__us").alias("__s_us"), "__start")
    joined = rows.join(
        starts, (F.col("publisher") == F.col("__s_pub")) & (F.col("__us") == F.col("__s_us")), "inner"
    )
    return joined.groupBy("publisher", "__start").agg(
        F.max("__us").alias("__last"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("channel").alias("n_channels"),
    ).select(
        "publisher",
        F.timestamp_micros("__start").alias("session_start"),
        F.timestamp_micros(F.col("__last") + F.lit(gap_micros)).alias("session_end"),
        "n_messages",
        "n_channels",
    )


# ---------------------------------------------------------------- delivery

DELIVERY_LATENCY_SQL = """
WITH d AS (SELECT channel, epoch_us(received_at) - timetoken // 10 AS us FROM channel_log)
SELECT channel, count(*) AS n_messages, min(us) / 1000.0 AS min_delay_ms, max(us) / 1000.0 AS max_delay_ms,
       avg(us) / 1000.0 AS mean_delay_ms, count(*) FILTER (WHERE us > 300000000) AS n_late
FROM d GROUP BY channel
"""


def delivery_latency(log: DataFrame, late_ms: int = LATE_DELIVERY_MS) -> DataFrame:
    """Per channel: messages, min/max/mean origination-to-arrival delay (ms), slow deliveries."""
    us = delay_micros()
    return (
        log.select("channel", us.alias("__us"))
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            (F.min("__us") / F.lit(1000.0)).alias("min_delay_ms"),
            (F.max("__us") / F.lit(1000.0)).alias("max_delay_ms"),
            (F.avg("__us") / F.lit(1000.0)).alias("mean_delay_ms"),
            F.count(F.when(F.col("__us") > F.lit(late_ms * 1000), 1)).alias("n_late"),
        )
    )


# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 1000


def latency_percentiles(log: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 99th-percentile delivery delay per channel from a mergeable quantile sketch.

    Each returned value is one of the channel's delays whose rank is within
    ``n / accuracy`` of the target (0.1% by default).
    """
    ms = delay_micros() / F.lit(1000.0)
    q = F.percentile_approx("__ms", [0.5, 0.99], accuracy)
    return (
        log.select("channel", ms.alias("__ms"))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("__q"))
        .select(
            "channel",
            "n_messages",
            F.col("__q")[0].alias("p50_delay_ms"),
            F.col("__q")[1].alias("p99_delay_ms"),
        )
    )


LATE_MESSAGES_SQL = """
WITH r AS (SELECT epoch_us(received_at) AS rus, max(timetoken // 10) AS m FROM channel_log GROUP BY 1),
w AS (SELECT rus, max(m) OVER (ORDER BY rus ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000000 AS wm FROM r)
SELECT l.channel, l.timetoken, l.publisher, l.received_at, make_timestamp(l.timetoken // 10) AS event_time,
       make_timestamp(w.wm) AS watermark
FROM channel_log l JOIN w ON epoch_us(l.received_at) = w.rus
WHERE l.timetoken // 10 < w.wm
"""


def late_messages(log: DataFrame, delay_micros_: int = WATERMARK_DELAY_MICROS) -> DataFrame:
    """Messages behind an event-time watermark when the log is replayed in arrival order.

    A row's watermark is the greatest event time among rows received strictly
    earlier, minus the delay. Arrival instants are aggregated first, the running
    maximum runs over range partitions, and rows join back on their arrival time.
    """
    rows = log.select(
        "channel", "timetoken", "publisher", "received_at",
        F.unix_micros("received_at").alias("__rus"), event_micros("timetoken").alias("__us"),
    )
    per_arrival = rows.groupBy("__rus").agg(F.max("__us").alias("__m"))
    marks = prefix_aggregate(per_arrival, [], "__rus", "__m", "max", "__before").select(
        F.col("__rus").alias("__w_rus"), (F.col("__before") - F.lit(delay_micros_)).alias("__wm")
    )
    late = rows.join(marks, F.col("__rus") == F.col("__w_rus"), "inner").where(F.col("__us") < F.col("__wm"))
    return late.select(
        "channel", "timetoken", "publisher", "received_at",
        F.timestamp_micros("__us").alias("event_time"), F.timestamp_micros("__wm").alias("watermark"),
    )


# ---------------------------------------------------------------- time buckets

HOURLY_ROLLUP_SQL = """
WITH t AS (SELECT channel, publisher, make_timestamp((timetoken // 10 // 3600000000) * 3600000000) AS hour
           FROM channel_log)
SELECT CASE grouping(channel, hour) WHEN 0 THEN 'hour' WHEN 1 THEN 'channel' ELSE 'all' END AS level,
       channel, hour, count(*) AS n_messages, count(DISTINCT publisher) AS n_publishers
FROM t GROUP BY ROLLUP (channel, hour)
"""


def hourly_rollup(log: DataFrame) -> DataFrame:
    """Messages and distinct publishers per (channel, UTC hour), per channel, and overall."""
    hour = _floor_time(event_micros("timetoken"), MICROS_PER_HOUR)
    level = (
        F.when(F.grouping_id() == 0, F.lit("hour"))
        .when(F.grouping_id() == 1, F.lit("channel"))
        .otherwise(F.lit("all"))
    )
    return (
        log.select("channel", "publisher", hour.alias("hour"))
        .rollup("channel", "hour")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("publisher").alias("n_publishers"), level.alias("level"))
        .select("level", "channel", "hour", "n_messages", "n_publishers")
    )


DAILY_CHANNEL_ACTIVITY_SQL = """
WITH t AS (SELECT *, CAST(make_timestamp(timetoken // 10) AS DATE) AS day,
                  epoch_us(received_at) - timetoken // 10 > 300000000 AS late FROM channel_log)
SELECT channel, day, count(*) AS n_messages,
       count(DISTINCT (channel, timetoken, publisher, payload, subscription)) AS n_distinct,
       count(DISTINCT publisher) AS n_publishers, count(*) FILTER (WHERE late) AS n_late
FROM t GROUP BY channel, day
"""


def daily_channel_activity(log: DataFrame, late_micros: int = LATE_ARRIVAL_MICROS) -> DataFrame:
    """Per (channel, UTC day of origination): messages, distinct envelopes, publishers, late arrivals.

    Copies collapse in a first aggregation over the whole envelope (partial,
    so a message redelivered a million times costs one row per partition); the
    second level counts envelopes and publishers per day.
    """
    us = event_micros("timetoken")
    late = (delay_micros() > F.lit(late_micros)).cast("int")
    envelopes = (
        log.select(*ENVELOPE_COLUMNS, F.date_from_unix_date(_div(us, MICROS_PER_DAY).cast("int")).alias("day"), late.alias("__late"))
        .groupBy("day", *ENVELOPE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("__copies"), F.sum("__late").alias("__late"))
    )
    return envelopes.groupBy("channel", "day").agg(
        F.sum("__copies").cast("bigint").alias("n_messages"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("publisher").alias("n_publishers"),
        F.sum("__late").cast("bigint").alias("n_late"),
    )


CHANNEL_MINUTE_COUNTS_SQL = """
SELECT channel, make_timestamp((timetoken // 10 // 60000000) * 60000000) AS window_start,
       make_timestamp((timetoken // 10 // 60000000) * 60000000 + 60000000) AS window_end, count(*) AS n_messages
FROM channel_log GROUP BY 1, 2, 3
"""


def minute_counts(df: DataFrame) -> DataFrame:
    """Messages per channel in one-minute tumbling windows of origination time.

    Works on a batch or a streaming DataFrame with ``event_time``.
    """
    return (
        df.groupBy("channel", F.window("event_time", "1 minute"))
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select("channel", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_messages")
    )


SLIDING_CHANNEL_COUNTS_SQL = """
WITH t AS (SELECT channel, publisher, timetoken // 10 AS us FROM channel_log),
w AS (SELECT channel, publisher, (us // 300000000) * 300000000 AS s FROM t
      UNION ALL SELECT channel, publisher, (us // 300000000) * 300000000 - 300000000 FROM t)
SELECT channel, make_timestamp(s) AS window_start, make_timestamp(s + 600000000) AS window_end,
       count(*) AS n_messages, count(DISTINCT publisher) AS n_publishers
FROM w GROUP BY channel, s
"""


def sliding_channel_counts(df: DataFrame) -> DataFrame:
    """Messages and distinct publishers per channel in 10-minute windows sliding by 5 minutes."""
    return (
        df.groupBy("channel", F.window("event_time", "10 minutes", "5 minutes"))
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("publisher").alias("n_publishers"))
        .select("channel", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_messages", "n_publishers")
    )


# ---------------------------------------------------------------- redelivery

DEDUPE_REDELIVERIES_SQL = """
SELECT channel, timetoken, publisher, payload, subscription, count(*) AS n_copies
FROM channel_log GROUP BY ALL
"""


def dedupe_redeliveries(log: DataFrame) -> DataFrame:
    """One row per distinct envelope (nulls equal to nulls) with its number of copies."""
    return log.groupBy(*ENVELOPE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))

