"""Helpers for column names containing dots, spaces or backticks, and for combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def deduplicate_column_names(
    names: Sequence[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Make `names` unique and distinct from `reserved`, comparing case-insensitively.

    On a collision, the lowercase name (or else the first) is unchanged. The others get the first
    available suffix: `_2`, `_3` and so on.
    """
    used = {"", *map(str.lower, reserved)}
    result = list(names)
    requested = set(map(str.lower, names))
    for index, name in sorted(
        enumerate(names), key=lambda entry: entry[1] != entry[1].lower()
    ):
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            result[index] = next(
                new for new in candidates if new.lower() not in used | requested
            )
        used.add(result[index].lower())
    return result


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))
