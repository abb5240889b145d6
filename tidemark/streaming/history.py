"""Keyed state of the audit stream: the versions of each user, kept by Spark's state store."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator
from itertools import islice

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

VERSION = "seq BIGINT, name STRING, email STRING, role STRING, updated_at TIMESTAMP_NTZ, changed_by STRING"
PAIRS = ("id BIGINT, old_seq BIGINT, new_seq BIGINT, turn BIGINT, old_name STRING, new_name STRING, old_email STRING, new_email STRING, "
         "old_role STRING, new_role STRING, updated_at TIMESTAMP_NTZ, changed_by STRING")
COLUMNS = [column.split()[0] for column in VERSION.split(", ")]
PAIR = Row(*(column.split()[0] for column in PAIRS.split(", ")))
SORTED_ROWS = 10_000  # rows of one user sorted in memory at a time


class PairVersions(StatefulProcessor):
    """Gives every pair of neighbouring versions that the rows of a batch create or change.

    Versions beyond the newest one, the usual case, need no look at the history.  Late
    ones are slotted between their neighbours, found in one pass over the user's
    history, and change the pair after them; ``turn`` counts a user's pairs within a
    batch, so that of two results for one ``new_seq`` the later counts.  A version that
    is delivered again is known and gives nothing.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getListState("versions", VERSION)
        self.newest = handle.getValueState("newest", VERSION)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        newest, turn = self.newest.get(), 0
        while chunk := {row["seq"]: tuple(row[c] for c in COLUMNS) for row in islice(rows, SORTED_ROWS)}:
            late = newest is not None and min(chunk) <= newest[0]
            if late:
                for version in self.versions.get():
                    chunk.pop(version[0], None)
            new = [chunk[seq] for seq in sorted(chunk)]
            if not new:
                continue
            stored = self.versions.get() if late else [newest] if newest else []
            for old, version in neighbours(new, stored):
                turn += 1
                yield PAIR(key[0], old[0], version[0], turn, *[x for pair in zip(old[1:4], version[1:4]) for x in pair], *version[4:])
            self.versions.appendList(new)
            newest = new[-1] if newest is None or new[-1][0] > newest[0] else newest
        self.newest.update(newest)


def neighbours(new: list[tuple], stored: Iterable[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Pairs of versions next to each other, one of which at least is new; ``new`` is sorted by its first value."""
    seqs = [version[0] for version in new]
    gaps = [[None, None] for _ in range(len(new) + 1)]  # the first and last stored version before, between and after the new ones
    for version in stored:
        gap = gaps[bisect(seqs, version[0])]
        if gap[0] is None or version[0] < gap[0][0]:
            gap[0] = version
        if gap[1] is None or version[0] > gap[1][0]:
            gap[1] = version
    for i, version in enumerate(new):
        before = gaps[i][1] or (new[i - 1] if i else None)
        if before:
            yield before, version
        if after := gaps[i + 1][0]:
            yield version, after
