"""Filter predicates that can be pushed down to a data source.

Spark pushes down simple comparisons, but only after the scan has been partitioned. Balancing JDBC
partitions requires counting the matching rows first, so each condition also carries its SQL.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import MAXYEAR, datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderscore.functions.dates import timestamp_literal

Bound = int | float | datetime

# A (year, month) pair.
Month = tuple[int, int]

_COMPARISONS = {
    "<": operator.lt,
    ">": operator.gt,
    ">=": operator.ge,
    "<>": operator.ne,
}

# Characters that Spark mishandles when translating a prefix or suffix filter into ``LIKE``.
_UNSAFE_LITERAL_CHARS = re.compile(r"['\\]")


@dataclass(frozen=True, eq=False)
class Condition:
    """A filter predicate that can be combined with ``&`` and ``|``.

    ``exact`` is the final filter. ``loose`` and ``sql`` are pushed down to the database and match
    a superset of its rows under any collation. Column names in ``sql`` are wrapped in braces.
    """

    exact: Column
    loose: Column
    sql: str

    def __and__(self, other: Condition) -> Condition:
        combined_sql = f"{self.sql} AND {other.sql}"
        return Condition(
            self.exact & other.exact, self.loose & other.loose, combined_sql
        )

    def __or__(self, other: Condition) -> Condition:
        return any_of([self, other])


def any_of(conditions: Iterable[Condition]) -> Condition:
    """Combine conditions with OR. An empty input matches no rows."""
    operands = list(conditions) or [Condition(F.lit(False), F.lit(False), "1 = 0")]
    return Condition(
        reduce(operator.or_, (operand.exact for operand in operands)),
        reduce(operator.or_, (operand.loose for operand in operands)),
        f"({' OR '.join(operand.sql for operand in operands)})",
    )


def compare(column: str, op: str, bound: Bound) -> Condition:
    """Match numbers or timestamps ``<``, ``>``, ``>=`` or ``<>`` a bound. Nulls never match."""
    value = timestamp_literal(bound) if isinstance(bound, datetime) else bound
    predicate = _COMPARISONS[op](F.col(column), value)
    return Condition(predicate, predicate, f"{{{column}}} {op} {sql_literal(bound)}")


def is_null(column: str) -> Condition:
    """Match rows where ``column`` is null."""
    return Condition(F.isnull(column), F.isnull(column), f"{{{column}}} IS NULL")


def text_equals(column: str, text: str) -> Condition:
    """Match rows where ``column`` equals ``text`` exactly.

    Pushed down as a prefix and suffix match, as some databases cannot compare long text columns.
    """
    col = F.col(column)
    parts = _UNSAFE_LITERAL_CHARS.split(text)
    pushdown_filter = col.startswith(parts[0]) & col.endswith(parts[-1])
    return Condition(
        col == text, pushdown_filter, f"{{{column}}} LIKE '{_to_like_pattern(text)}'"
    )


def ends_with(column: str, suffix: str) -> Condition:
    """Match rows where ``column`` ends with exactly ``suffix``."""
    col = F.col(column)
    pushdown_filter = col.endswith(_UNSAFE_LITERAL_CHARS.split(suffix)[-1])
    return Condition(
        col.endswith(suffix),
        pushdown_filter,
        f"{{{column}}} LIKE '%{_to_like_pattern(suffix)}'",
    )


def in_months(column: str, start: Month, end: Month) -> Condition:
    """Match timestamps in the calendar months from ``start`` to ``end``, inclusive."""
    start_filter = compare(column, ">=", datetime(*start, 1))
    year = end[0] + end[1] // 12
    month = end[1] % 12 + 1
    return (
        start_filter
        if year > MAXYEAR
        else start_filter & compare(column, "<", datetime(year, month, 1))
    )


def in_month_of_year(
    column: str, month: int, after: datetime, last_year: int
) -> Condition:
    """Match timestamps later than ``after`` that fall in ``month`` of any year.

    Sources cannot prune on ``month(column)``, so one range per year is pushed down instead. The
    range after ``last_year`` is open-ended, so ``last_year`` only affects performance.
    """
    first_year = after.year + (month < after.month)
    open_range_year = max(first_year, last_year + 1)
    months = [(year, month) for year in range(first_year, open_range_year)]
    month_ranges = [in_months(column, year_month, year_month) for year_month in months]
    open_range = compare(column, ">=", datetime(open_range_year, month, 1))
    condition = compare(column, ">", after) & any_of([*month_ranges, open_range])
    return replace(condition, exact=condition.exact & (F.month(column) == month))


def sql_literal(bound: Bound) -> str:
    """Format a number or timestamp as a portable SQL literal."""
    return f"'{bound}'" if isinstance(bound, datetime) else str(bound)


def _to_like_pattern(text: str) -> str:
    """Build a ``LIKE`` pattern for ``text``, using wildcards to avoid dialect-specific escaping."""
    return re.sub("[^A-Za-z0-9_-]+", "%", text)
