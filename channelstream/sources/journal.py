"""A numbered journal of the files of a growing folder.

A stream that follows a folder must know which files it has read. The journal keeps
that knowledge: every time new files are found, they are written down as the next
entry, with each channel's newest timetoken so far. A position in the folder is then one
number, however many files there are, and a batch is the entries between two numbers.

Each entry is a file of its own below the journal's folder. It is written under another
name and moved into place, so an entry is whole or absent. One stream at a time writes to
a journal; a stream that starts again continues it, from where its first start lay.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyarrow import fs

START = "start"


class FileJournal:
    """Entries of file names, numbered from 1."""

    def __init__(self, place: str):
        self.storage, self.place = fs.FileSystem.from_uri(place) if "://" in place else (fs.LocalFileSystem(), place.removeprefix("file:"))
        self.entries: list[list[str]] = []
        self.seen: set[str] = set()
        self.newest: dict[str, int] = {}

    def _read(self, name: str) -> Any:
        if self.storage.get_file_info(f"{self.place}/{name}.json").type != fs.FileType.File:
            return None
        with self.storage.open_input_stream(f"{self.place}/{name}.json") as stored:
            return json.loads(stored.read())

    def _write(self, name: str, content: Any) -> None:
        self.storage.create_dir(self.place, recursive=True)
        with self.storage.open_output_stream(f"{self.place}/{name}.unfinished") as stored:
            stored.write(json.dumps(content).encode())
        self.storage.move(f"{self.place}/{name}.unfinished", f"{self.place}/{name}.json")

    def load(self) -> None:
        """Take in entries that were written since the last time."""
        while (entry := self._read(f"{len(self.entries) + 1:012d}")) is not None:
            self.entries.append(entry["files"])
            self.seen.update(entry["files"])
            self.newest = entry["newest"]

    def unseen(self, files: Iterable[str]) -> list[str]:
        self.load()
        return sorted(set(files) - self.seen)

    def append(self, files: list[str], newest: Mapping[str, int]) -> None:
        """Write down new files, and the newest timetokens that they hold, as the next entry."""
        merged = {c: max(t, self.newest.get(c, t)) for c, t in newest.items()}
        self._write(f"{len(self.entries) + 1:012d}", {"files": files, "newest": dict(sorted({**self.newest, **merged}.items()))})
        self.load()

    def position(self) -> dict[str, Any]:
        """The end of the journal."""
        return {"entry": len(self.entries), "positions": self.newest}

    def start(self) -> dict[str, Any]:
        """Where the journal ended when this was first asked."""
        if self._read(START) is None:
            self._write(START, self.position())
        return self._read(START)

    def between(self, start: int, end: int) -> list[str]:
        """Files of the entries after ``start`` up to ``end``."""
        self.load()
        return [name for entry in self.entries[start:end] for name in entry]
