"""Bucketing and cleaning of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each fixed age band after the first.
AGE_BAND_CUTS = (18, 25, 35, 45, 55)


def bucketize(value: str, splits: Sequence[float]) -> Column:
    """Return the bucket index: the number of `splits` less than or equal to `value`.

    The result is null if `value` is null or `splits` is empty.
    """
    return F.expr(
        " + ".join(f"int({value} >= {float(split)}d)" for split in splits)
        or "int(null)"
    )


def age_band() -> Column:
    """Bucket `age` into a fixed band from 0 to 5."""
    return bucketize("age", AGE_BAND_CUTS)


def finite_or_zero(value: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"if(abs(double({value})) < double('infinity'), {value}, 0)")
