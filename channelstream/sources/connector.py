"""The channel connector: a named streaming source configured by options.

``spark.readStream.format("channels").options(...).load()`` consumes the
channels of one source through a transport (``sources.transport``).

* **Options** are the sixteen connector options plus ``path`` (where the
  default transport finds its log), ``transport`` (``module:Class`` of another
  transport), ``start`` (``earliest``, ``latest`` or a timetoken), and what the transport
  takes itself (``journal``, or ``ranges`` and ``shares``). They are
  validated when the source is created: every failure is collected, then one
  error lists them all.
* **Offsets** hold each channel's newest timetoken and how far the transport has handed
  out its log. They do not grow with the log. The driver only plans the fetch requests;
  executors fetch them in parallel.
* **Start**: ``earliest``, ``latest`` (each channel's newest timetoken when the stream
  first started; the transport keeps it over restarts) or a timetoken. It applies to single
  records: those at or before the start are left out, however late they arrive.
* **Retries**: a failed fetch attempt is discarded and retried under the
  reconnection policy (none: never; linear: every 3 s; exponential: 1 s
  doubling to 32 s), at most ``max-reconnect-attempts`` times. A recorded fetch that
  took more attempts than that fails the read.
* **Output**: the envelope plus ``fetch_id``, ``seq`` and ``attempt``. A recorded log
  also holds what failed attempts returned; ``operators.fetches.last_attempts`` leaves
  the delivered one. ``open_connector`` applies it in batch. On a stream, attempts may
  arrive apart; ``streaming.retries.each_record_once`` tells them from new records.

Payload decryption is not done inside the source: ``open_connector`` applies
``decrypt_payloads`` (built-in Spark expressions) to its output, keeping the key
out of the source's options and offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..functions.channels import parse_channel_list
from ..functions.cipher import decrypt_payloads
from ..functions.options import (
    DEFAULT_MAX_RECONNECT_ATTEMPTS,
    DEFAULT_RECONNECTION_POLICY,
    OPTION_COLUMNS,
    Failure,
    InvalidOptions,
    validate,
)
from ..operators.fetches import last_attempts
from ..schema import CONNECTOR
from .transport import FetchFailed, Transport, load_transport

FORMAT = "channels"

# Retry delays of the reconnection policies, in seconds.
LINEAR_DELAY_SECONDS = 3
EXPONENTIAL_FIRST_SECONDS = 1
EXPONENTIAL_MAX_SECONDS = 32

_EXTRA_OPTIONS = ("path", "transport", "start", "journal", "ranges", "shares")


def retry_delays(policy: str, max_attempts: int) -> list[float]:
    """Waits before each retry allowed by a reconnection policy."""
    policy = policy.lower()
    if policy == "none":
        return []
    if policy == "linear":
        return [float(LINEAR_DELAY_SECONDS)] * max_attempts
    return [float(min(EXPONENTIAL_FIRST_SECONDS * 2**i, EXPONENTIAL_MAX_SECONDS)) for i in range(max_attempts)]


def _canonical(options: Mapping[str, str]) -> dict[str, str]:
    """Map option keys to their canonical spelling (Spark may lower-case them)."""
    names = {name.lower(): name for name in list(OPTION_COLUMNS) + list(_EXTRA_OPTIONS)}
    return {names.get(k.lower(), k): v for k, v in options.items()}


class ConnectorConfig:
    """Checked options of one source."""

    def __init__(self, options: Mapping[str, str]):
        opts = _canonical(options)
        failures = validate(opts)
        if opts.get("cipher-key"):
            failures.append(
                Failure("cipher-key", "decrypt payloads with open_connector(cipher_key=...) or decrypt_payloads()")
            )
        start = opts.get("start", "latest")
        floor = int(start) if start.lstrip("-").isdigit() else None
        if floor is None and start not in ("earliest", "latest"):
            failures.append(Failure("start", f"start must be earliest, latest or a timetoken, not '{start}'"))
        if failures:
            raise InvalidOptions(failures)
        self.options = opts
        self.reference_name = opts["referenceName"]
        self.channels = parse_channel_list(opts["channels"])
        self.start = start
        self.floor = floor
        self.policy = opts.get("reconnection-policy") or DEFAULT_RECONNECTION_POLICY
        self.max_attempts = int(opts.get("max-reconnect-attempts") or DEFAULT_MAX_RECONNECT_ATTEMPTS)
        self.transport_spec = opts.get("transport")

    def transport(self) -> Transport:
        return load_transport(self.transport_spec, self.options)


class FetchPartition(InputPartition):
    """A group of fetch requests, read by one task, and the timetoken to start after: of all channels or of each."""

    def __init__(self, index: int, requests: list[Any], floor: int | dict[str, int] | None):
        super().__init__(index)
        self.requests = requests
        self.floor = floor


def _after_start(config: ConnectorConfig, floor: int | dict[str, int] | None, records: pa.Table) -> pa.Table:
    """Records of the source's channels beyond its start; those without a timetoken stay."""
    records = records.filter(pc.is_in(records["channel"], pa.array(config.channels, pa.string())))
    if isinstance(floor, dict):
        place = pc.index_in(records["channel"], pa.array(list(floor), pa.string()))
        floor = pc.take(pa.array(list(floor.values()), pa.int64()), place)
    if floor is None:
        return records
    return records.filter(pc.fill_null(pc.greater(records["timetoken"], floor), True))


def _read_partition(config: ConnectorConfig, partition: FetchPartition) -> Iterator[pa.RecordBatch]:
    transport = config.transport()
    delays = retry_delays(config.policy, config.max_attempts)
    layout = to_arrow_schema(CONNECTOR)
    for request in partition.requests:
        attempt = 1
        while True:
            try:
                records = transport.fetch(request, attempt)
                break
            except FetchFailed:
                if attempt > len(delays):
                    raise
                transport.wait(delays[attempt - 1])
                attempt += 1
        records = _after_start(config, partition.floor, records.select(layout.names).cast(layout))
        if (pc.max(records["attempt"]).as_py() or 1) > len(delays) + 1:
            raise FetchFailed(f"a fetch of {config.reference_name} failed {len(delays) + 1} times")
        yield from records.to_batches()


def _partitions(requests: list[list[Any]], floor: int | dict[str, int] | None) -> list[FetchPartition]:
    return [FetchPartition(i, group, floor) for i, group in enumerate(requests)]


class ChannelStreamReader(DataSourceStreamReader):
    def __init__(self, config: ConnectorConfig):
        self.config = config
        self.transport = config.transport()

    def _first(self) -> dict | None:
        return self.transport.first(self.config.channels) if self.config.start == "latest" else None

    def initialOffset(self) -> dict:
        return self._first() or {}

    def latestOffset(self) -> dict:
        return self.transport.progress(self.config.channels)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first = self._first()
        return _partitions(self.transport.plan(start, end), first["positions"] if first else self.config.floor)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_partition(self.config, partition)

    def commit(self, end: dict) -> None:
        return None


class ChannelBatchReader(DataSourceReader):
    """Reads everything that is stored beyond the start, once; nothing lies beyond ``latest``."""

    def __init__(self, config: ConnectorConfig):
        self.config = config

    def partitions(self) -> list[InputPartition]:
        requests = [] if self.config.start == "latest" else self.config.transport().plan({}, None)
        return _partitions(requests, self.config.floor)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_partition(self.config, partition)


class ChannelsDataSource(DataSource):
    """Named source ``channels``; see the module docstring."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return CONNECTOR

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ChannelStreamReader(ConnectorConfig(self.options))

    def reader(self, schema: StructType) -> DataSourceReader:
        return ChannelBatchReader(ConnectorConfig(self.options))


def register(spark: SparkSession) -> None:
    """Make ``format("channels")`` available in this session."""
    spark.dataSource.register(ChannelsDataSource)


def open_connector(
    spark: SparkSession, options: Mapping[str, Any], cipher_key: str | None = None, streaming: bool = True
) -> DataFrame:
    """The connector's records as a DataFrame, decrypted when ``cipher_key`` is given.

    Options are checked before Spark sees them, so every failure is reported at
    once; option values are passed as strings, as Spark does.
    """
    opts = {k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in options.items() if v is not None}
    ConnectorConfig(opts)
    register(spark)
    reader = spark.readStream if streaming else spark.read
    df = reader.format(FORMAT).options(**opts).load()
    if not streaming:
        df = last_attempts(df)
    return decrypt_payloads(df, cipher_key, on_error="fail")
