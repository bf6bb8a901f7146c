"""Numerically stable scalar functions that avoid overflow and precision loss."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def sigmoid(logit: ColumnOrName) -> Column:
    return 1 / (1 + F.exp(-as_column(logit)))


def log_loss(logit: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute binary cross-entropy from a logit without overflowing on large logits."""
    logit = as_column(logit)
    return (
        F.greatest(logit, F.lit(0.0))
        - logit * as_column(label)
        + F.log1p(F.exp(-F.abs(logit)))
    )
