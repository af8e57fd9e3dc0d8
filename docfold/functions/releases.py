"""Release numbers: exact decimal(10,2) values."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfold.schemas import RELEASE


def parse_release(value: object) -> Decimal:
    """A release given as text or number, as an exact decimal(10,2).

    Values that need more than two decimal places or more than eight integer digits, and text
    that is not a number, are rejected rather than rounded.  Floats go through their shortest
    text form, so 1.1 means 1.10.
    """
    if isinstance(value, bool):
        raise ValueError(f"not a release number: {value!r}")
    try:
        number = Decimal(repr(value)) if isinstance(value, float) else Decimal(str(value).strip())
    except InvalidOperation:
        raise ValueError(f"not a release number: {value!r}") from None
    if not number.is_finite():
        raise ValueError(f"not a release number: {value!r}")
    exact = number.quantize(Decimal("0.01"))
    if exact != number or abs(exact) >= Decimal(10) ** 8:
        raise ValueError(f"release {value!r} does not fit decimal(10,2) exactly")
    return exact


def release_literal(value: object) -> Column:
    return F.lit(parse_release(value)).cast(RELEASE)


def whole_release(release: Column) -> Column:
    """A release rounded to a whole number, halves away from zero (2.50 gives 3)."""
    return F.round(release, 0).cast("decimal(11,0)")
