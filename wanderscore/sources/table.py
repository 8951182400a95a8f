"""Abstract interface for the tables that jobs write to."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from wanderscore.sources.conditions import Condition

logger = logging.getLogger(__name__)

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]{1,100}")


class Table(ABC):
    """A table with atomic writes.

    Every write commits the table's next version. If two writes conflict, exactly one succeeds; the
    other raises ``ConcurrentWriteError``, changes nothing and can be retried.

    A write may carry a ``label`` as an idempotency key, such as a run timestamp or micro-batch ID.
    The table records it and skips later writes with the same label, so jobs are safe to restart.
    """

    name: str

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists and can be read."""

    @abstractmethod
    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def read_back(self, label: str, fallback_filter: Condition) -> DataFrame:
        """Return the current state of the rows appended with this label.

        If they are no longer stored separately, ``fallback_filter`` selects them from the table.
        """

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append ``df``, creating the table if needed, and return the number of rows written."""
        return self._write_once(df, label, keep_stored=True)

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Fails if the table has been written to since the last ``read``, as those rows would be lost.
        """
        return self._write_once(df, label, keep_stored=False)

    def _write_once(self, df: DataFrame, label: str | None, keep_stored: bool) -> int:
        if self._is_written(label):
            return 0
        row_count = self._write(df, label, keep_stored)
        logger.info("%s: wrote %d rows", self.name, row_count)
        return row_count

    def _is_written(self, label: str | None) -> bool:
        if label is None:
            return False
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(f"a label must match {_LABEL_PATTERN.pattern}: {label!r}")
        if is_committed := self.has(label):
            logger.info("%s: %s was already written", self.name, label)
        return is_committed

    @abstractmethod
    def _write(self, df: DataFrame, label: str | None, keep_stored: bool) -> int:
        """Commit ``df`` together with its label and return the number of rows written."""
