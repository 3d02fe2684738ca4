"""Append-only changelog tables whose current state is resolved at read time (merge-on-read)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linewatch.sources.database import Change, Database, Table

APPENDS_BEFORE_COMPACTION = 24


@dataclass(frozen=True)
class CompactedLog:
    """An append-only table with periodic compaction.

    `compacted` must reduce its input to a minimal set of rows that stays equivalent under any later appends.
    """

    table: Table
    compacted: Callable[[DataFrame], DataFrame]

    def append(self, database: Database, change: Change, df: DataFrame) -> None:
        """Append rows, periodically compacting the existing ones first so reads don't slow down as the log grows."""
        if len(database.folders.get(self.table.name, [])) >= APPENDS_BEFORE_COMPACTION:
            change.replace(self.table, self.compacted(database.read(self.table)))
        change.append(self.table, df)
