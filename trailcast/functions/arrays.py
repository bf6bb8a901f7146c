"""Slicing, padding and indexing for array columns. Positions are 1-based, as in Spark."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName


def array_sql(values: Iterable, element_type: str) -> str:
    """Return SQL for an array that is constant-folded to a single literal regardless of length.

    Values must be numbers, strings that need no escaping, or None (which becomes null).
    """
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def array_literal(values: Iterable, element_type: str) -> Column:
    return F.expr(array_sql(values, element_type))


def is_null_free(values: ColumnOrName) -> Column:
    return F.forall(values, lambda value: value.isNotNull())


def first_n(values: ColumnOrName, count: Column | int) -> Column:
    return F.slice(values, 1, count)


def last_n(values: ColumnOrName, count: int) -> Column:
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def _zero_padding(values: ColumnOrName, length: int) -> Column:
    return F.array_repeat(F.lit(0), length - F.size(values))


def pad_right(values: ColumnOrName, length: int) -> Column:
    return F.concat(values, _zero_padding(values, length))


def pad_left(values: ColumnOrName, length: int) -> Column:
    return F.concat(_zero_padding(values, length), values)


def positions(values: ColumnOrName) -> Column:
    """Return the positions 1 through ``size(values)``, or an empty array for empty input."""
    return F.slice(F.sequence(F.lit(0), F.size(values)), 2, F.size(values))


def take_positions(values: ColumnOrName, selected_positions: ColumnOrName) -> Column:
    return F.transform(
        selected_positions, lambda position: F.element_at(values, position)
    )


def one_hot(index: Column, length: int) -> Column:
    """Return an array of zeros with a 1 at the 0-based ``index``."""
    zero = F.lit(0)
    return F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1)),
        F.array_repeat(zero, length - 1 - index),
    )
