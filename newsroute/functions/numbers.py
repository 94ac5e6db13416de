"""Reading numbers written as text in delimited files and messages.

Spark's ANSI casts reject ``"11.0"`` as an integer and accept ``"1e3"``, while
the files we read write codes as doubles and ids as plain digits.  These
expressions state the accepted forms explicitly and give null for anything
else, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits only: "7", " 7", "-3".
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with optional fraction and exponent: "4", "4.0", ".5", "1e3".
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bind(value: Column, body) -> Column:
    """Apply ``body`` to ``value`` evaluated once.

    Spark inlines a column each time an expression mentions it; binding it
    as a lambda argument keeps a regex match and a cast from running several
    times per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_number(c: Column | str) -> Column:
    """Digits with an optional sign, surrounding spaces ignored, as bigint; else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))


def finite_number(c: Column | str) -> Column:
    """A finite decimal number, surrounding spaces ignored, as double; else null.

    Words, ``NaN``, ``Infinity`` and values that overflow a double give null.
    """
    t = F.trim(_col(c))
    parsed = F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))
    return _bind(parsed, lambda v: F.when(F.abs(v) < F.lit(float("inf")), v))


def whole_code(c: Column | str) -> Column:
    """A class code written as a number (``"11"`` or ``"11.0"``) as int; else null."""
    return _bind(
        finite_number(c),
        lambda v: F.when((v == F.floor(v)) & v.between(_INT_MIN, _INT_MAX), v.cast("int")),
    )
