"""Number expressions for text leaves of vendor payloads."""

from pyspark.sql import Column, functions as F

_INF = float("inf")
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def finite_double(text: Column) -> Column:
    """``text`` read as a double; null when it is not a finite decimal number.

    The cast alone would also take type suffixes and hexadecimal floats.
    """
    value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def lenient_double(text: Column, default: float = 0.0) -> Column:
    """``text`` read as a finite double, ``default`` for anything else."""
    return F.coalesce(finite_double(text), F.lit(default))


def digits_to_long(text: Column) -> Column:
    """``text`` as a bigint when it is all digits and fits, else null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
