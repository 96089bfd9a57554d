"""Transports: how the channel connector talks to a message service.

* ``progress(channels)``: how far the service can be read now, as a JSON-like dict.
  ``positions`` in it holds each channel's newest timetoken; the rest is the
  transport's own and tells what has been handed out.
* ``first(channels)``: that position as it was when the stream began, whenever asked.
  It is what a start at ``latest`` means.
* ``plan(start, end)``: the fetch requests that cover what lies between two such
  positions, in groups; one task reads a group. ``start`` is empty for a stream that
  begins at the earliest message, and ``end`` is None for all there is.
* ``fetch(request, attempt)``: the records of one attempt of one request, as an
  Arrow table, or ``FetchFailed`` when that attempt failed.

All but ``fetch`` run on the Spark driver while planning a micro-batch; ``fetch`` runs
inside tasks on executors. A transport must be picklable and importable there.

``FetchLogTransport`` replays a recorded fetch log (Parquet files with one row per record
of one attempt of one fetch). Its progress is an entry of a ``FileJournal``, so each file
is read once, whatever timetokens it holds, and the position stays small.

``MessageLogTransport`` reads a stored message log by channel and timetoken. A busy channel
is read in several ranges at once.
"""

from __future__ import annotations

import importlib
import json
import time
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq

from ..schema import ENVELOPE_COLUMNS
from .journal import FileJournal

# Record columns a transport returns, besides the envelope.
RECORD_COLUMNS = (*ENVELOPE_COLUMNS, "fetch_id", "seq", "attempt")

# Stored bytes of a fetch log that one task reads.
TASK_BYTES = 64 << 20


class FetchFailed(RuntimeError):
    """One attempt of a fetch failed; records it returned must be discarded."""


class Transport:
    """Interface of a connector transport (see module docstring)."""

    def progress(self, channels: Iterable[str]) -> dict[str, Any]:
        raise NotImplementedError

    def first(self, channels: Iterable[str]) -> dict[str, Any]:
        raise NotImplementedError

    def plan(self, start: Mapping[str, Any], end: Mapping[str, Any] | None) -> list[list[Any]]:
        raise NotImplementedError

    def fetch(self, request: Any, attempt: int) -> pa.Table:
        raise NotImplementedError

    def wait(self, seconds: float) -> None:
        """Pause before a retry."""
        time.sleep(seconds)


class FetchLogTransport(Transport):
    """Replays a recorded fetch log stored as Parquet at ``path``.

    The journal lies where the option ``journal`` says, else in the log's own folder.
    """

    def __init__(self, path: str, options: Mapping[str, str]):
        self.path = path
        self.place = options.get("journal") or f"{path.rstrip('/')}/_journal-{options.get('referenceName')}"

    def _dataset(self, files: list[str] | None = None) -> ds.Dataset:
        log = ds.dataset(self.path, format="parquet")
        return log if files is None else ds.dataset(files, schema=log.schema, filesystem=log.filesystem, format="parquet")

    def files(self) -> list[str]:
        return self._dataset().files

    def _journal(self) -> FileJournal:
        """The journal with all files of the log. Files that it lacks are looked through for their newest timetokens."""
        journal = FileJournal(self.place)
        new = journal.unseen(self.files())
        if new:
            newest: dict[str, int] = {}
            named = pc.field("timetoken").is_valid() & pc.field("channel").is_valid()
            for batch in self._dataset(new).to_batches(columns=["channel", "timetoken"], filter=named):
                top = pa.Table.from_batches([batch]).group_by("channel").aggregate([("timetoken", "max")])
                for channel, token in zip(top["channel"].to_pylist(), top["timetoken_max"].to_pylist()):
                    newest[channel] = max(token, newest.get(channel, token))
            journal.append(new, newest)
        return journal

    def progress(self, channels: Iterable[str]) -> dict[str, Any]:
        return _of_channels(self._journal().position(), channels)

    def first(self, channels: Iterable[str]) -> dict[str, Any]:
        return _of_channels(self._journal().start(), channels)

    def plan(self, start: Mapping[str, Any], end: Mapping[str, Any] | None) -> list[list[Any]]:
        """Requests are shares of a file's row groups; small files are read several to a task."""
        new = self.files() if end is None else FileJournal(self.place).between(start.get("entry", 0), end["entry"])
        if not new:
            return []
        groups, held = [[]], 0
        for info in self._dataset().filesystem.get_file_info(new):
            shares = -(-info.size // TASK_BYTES) or 1
            for share in range(shares):
                if groups[-1] and held + info.size // shares > TASK_BYTES:
                    groups.append([])
                    held = 0
                groups[-1].append((info.path, share, shares))
                held += info.size // shares
        return groups

    def fetch(self, request: Any, attempt: int) -> pa.Table:
        path, share, shares = request
        with self._dataset().filesystem.open_input_file(path) as stored:
            log = pq.ParquetFile(stored)
            return log.read_row_groups(list(range(share, log.num_row_groups, shares)), columns=list(RECORD_COLUMNS))


def _of_channels(position: dict[str, Any], channels: Iterable[str]) -> dict[str, Any]:
    wanted = set(channels)
    return {**position, "positions": {c: t for c, t in position["positions"].items() if c in wanted}}


class MessageLogTransport(Transport):
    """Reads the message log at ``path`` up to where it ended when the stream was started.

    The option ``ranges`` is a JSON object. It holds, for each channel, the timetokens at
    which its ranges end, in order (``streaming.backfill`` works them out); the last one
    is the channel's newest. Each range of a busy channel is a request. Quiet channels, which
    have one range, are requested together until they fill a request: the option ``shares``
    lists what part of one each channel of ``ranges`` fills.

    A request names its channels, each followed by the timetokens after which and up to
    which it is read.
    """

    SHARE = 1 / 8  # of a channel whose share is not given

    def __init__(self, path: str, options: Mapping[str, str]):
        self.path = path
        self.ranges: dict[str, list[int]] = json.loads(options["ranges"])
        self.shares: dict[str, float] = dict(zip(self.ranges, json.loads(options.get("shares") or "[]")))

    def progress(self, channels: Iterable[str]) -> dict[str, Any]:
        return {"positions": {c: self.ranges[c][-1] for c in sorted(channels) if c in self.ranges}}

    def plan(self, start: Mapping[str, Any], end: Mapping[str, Any] | None) -> list[list[Any]]:
        busy, quiet, held = [], [], 1.0
        for channel, until in sorted((end or self.progress(self.ranges))["positions"].items()):
            after = start.get("positions", {}).get(channel)
            if after is not None and after >= until:
                continue
            inner = [t for t in self.ranges.get(channel, ()) if t < until and (after is None or t > after)]
            if inner:
                busy += zip([channel] * (len(inner) + 1), [after, *inner], [*inner, until])
                continue
            share = self.shares.get(channel, self.SHARE)
            if not quiet or held + share > 1:
                quiet.append([])
                held = 0.0
            quiet[-1] += (channel, after, until)
            held += share
        return [[request] for request in busy] + [[tuple(request)] for request in quiet]

    def fetch(self, request: Any, attempt: int) -> pa.Table:
        channels, after, until = pa.array(request[::3], pa.string()), request[1::3], request[2::3]
        channel, token = pc.field("channel"), pc.field("timetoken")
        # The outer bounds let whole row groups be passed over.
        wanted = [channel >= min(request[::3]), channel <= max(request[::3]), channel.isin(channels), token <= max(until)]
        if None not in after:
            wanted.append(token > min(after))
        log = ds.dataset(self.path, format="parquet")
        found = log.to_table(columns=list(ENVELOPE_COLUMNS), filter=reduce(lambda a, b: a & b, wanted))
        if len(channels) > 1:
            place = pc.index_in(found["channel"], channels)
            begun = pc.fill_null(pc.greater(found["timetoken"], pc.take(pa.array(after, pa.int64()), place)), True)
            found = found.filter(pc.and_(begun, pc.less_equal(found["timetoken"], pc.take(pa.array(until, pa.int64()), place))))
        numbers = [np.full(len(found), max(until)), np.arange(len(found), dtype=np.int32), np.ones(len(found), np.int32)]
        for name, values in zip(("fetch_id", "seq", "attempt"), numbers):
            found = found.append_column(name, pa.array(values))
        return found


def load_transport(spec: str | None, options: Mapping[str, str]) -> Transport:
    """Build the transport named by ``module:Class`` (default: the fetch-log replay)."""
    if not spec:
        path = options.get("path")
        if not path:
            raise ValueError("the fetch-log transport needs the 'path' option")
        return FetchLogTransport(path, options)
    module_name, _, attr = spec.partition(":")
    factory = getattr(importlib.import_module(module_name), attr)
    return factory(options.get("path"), options)
