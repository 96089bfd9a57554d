"""Order-dependent computations that stay balanced on hot keys.

Positions, gaps and sessions need each value's predecessors within a key (a
channel or a publisher). A window partitioned by that key sends the whole key
to one task, and one channel may hold a third of all messages. Instead:

1. the rows, already distinct in ``keys + [order]``, are range-partitioned on
   ``keys + [order]``: a hot key spans many partitions, each of bounded size;
2. within every partition a window (partitioned by partition id and key)
   computes the running aggregate; each such group is at most one range
   partition large;
3. a per-(partition, key) summary, about one row per key plus one per
   partition, yields by a second window what earlier partitions contribute;
4. that carry joins back on (partition, key) and is combined with step 2.

The rows of steps 1-2 are checkpointed once, so both uses see one partition
assignment, also after an executor is lost. Nothing is collected to the driver,
and no task sees more than one range partition of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__range_pid"
_LOCAL = "__local_prefix"
_TOTAL = "__partition_total"
_CARRY = "__carry"

_COMBINE = {"max": F.max, "min": F.min, "sum": F.sum}


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str | Column,
    how: str,
    out: str,
    inclusive: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``how`` (max, min or sum) of ``value`` over rows of the same
    ``keys`` with a smaller ``order`` (also the row itself when ``inclusive``).

    Rows must be distinct in ``keys + [order]``; callers pre-aggregate ties. The
    result is null where no row precedes (for ``sum`` too).
    """
    if how not in _COMBINE:
        raise ValueError(f"how must be one of {sorted(_COMBINE)}")
    combine = _COMBINE[how]
    keys = list(keys)
    n = num_partitions or _partitions(df)
    val = F.col(value) if isinstance(value, str) else value
    ranged = (
        df.withColumn("__value", val)
        .repartitionByRange(n, *[F.col(k) for k in keys], F.col(order))
        .withColumn(_PID, F.spark_partition_id())
    )
    local_frame = Window.partitionBy(_PID, *keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    # Range bounds are sampled each time the exchange runs, so the partition
    # assignment is materialized once (a reliable checkpoint in the shared
    # checkpoint folder) before the two branches below read it.
    with_local = ranged.withColumn(_LOCAL, combine("__value").over(local_frame)).checkpoint()

    summary = with_local.groupBy(_PID, *keys).agg(combine("__value").alias(_TOTAL))
    carry_window = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    carry_frame = carry_window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn(_CARRY, combine(_TOTAL).over(carry_frame)).select(
        F.col(_PID).alias("__carry_pid"),
        *[F.col(k).alias(f"__carry_key{i}") for i, k in enumerate(keys)],
        _CARRY,
    )
    # Keys may be null (a null channel is a group of its own): match null-safely.
    cond = [F.col(_PID) == F.col("__carry_pid")] + [
        F.col(k).eqNullSafe(F.col(f"__carry_key{i}")) for i, k in enumerate(keys)
    ]
    joined = with_local.join(carry, on=cond, how="left").drop(
        "__carry_pid", *[f"__carry_key{i}" for i in range(len(keys))]
    )
    if how == "sum":
        combined = F.when(
            F.col(_LOCAL).isNull() & F.col(_CARRY).isNull(), F.lit(None)
        ).otherwise(F.coalesce(F.col(_LOCAL), F.lit(0)) + F.coalesce(F.col(_CARRY), F.lit(0)))
    else:
        fn = F.greatest if how == "max" else F.least
        combined = fn(F.col(_LOCAL), F.col(_CARRY))
    return joined.withColumn(out, combined).drop(_PID, _LOCAL, _CARRY, "__value")


def previous_value(
    df: DataFrame, keys: Sequence[str], order: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the largest ``order`` value below each row's, within ``keys``.

    Rows must be distinct in ``keys + [order]``.
    """
    return prefix_aggregate(df, keys, order, order, "max", out, num_partitions=num_partitions)


def dense_position(
    df: DataFrame, keys: Sequence[str], order: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out``: 1-based dense rank of ``order`` within ``keys``.

    Rows must be distinct in ``keys + [order]``; the rank is one plus the count of
    smaller values.
    """
    ranked = prefix_aggregate(df, keys, order, F.lit(1).cast("bigint"), "sum", "__before", num_partitions=num_partitions)
    return ranked.withColumn(out, F.coalesce(F.col("__before"), F.lit(0)).cast("bigint") + F.lit(1)).drop("__before")
