"""Strict parsing of numeric strings from source data.

Spark's casts are both too lax (``NaN``, ``1d``, padding) and too strict (``39.0`` as an integer)
for the number formats found in exports and spreadsheets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ZERO = r"\A[+-]?[0.]++(?:[eE]|\z)"
# A bigint has at most 19 significant digits.
_UP_TO_19_DIGITS = r"\A[+-]?[0.]*+(?:\d\.?){1,19}+[0.]*+(?:[eE]|\z)"


def to_number(text: Column, data_type: str) -> Column:
    """Parse text in decimal or scientific notation as ``double``, ``int`` or ``bigint``.

    Return null unless the value is finite and, for integer types, integral and in range.
    """
    as_double = text.try_cast("double")
    if data_type == "double":
        return when(text.rlike(_NUMBER) & (F.abs(as_double) < float("inf")), as_double)
    # decimal(38,19) is exact for any value with up to 19 significant digits and a magnitude in [1, 1e19).
    as_decimal = text.try_cast("decimal(38,19)")
    is_integral = (
        text.rlike(_UP_TO_19_DIGITS)
        & (F.abs(as_double) >= 1)
        & (F.abs(as_double) < 1e19)
        & (as_decimal % 1 == 0)
    )
    as_integer = when(text.rlike(_ZERO), lit(0).cast(data_type)).when(
        is_integral, as_decimal.try_cast(data_type)
    )
    return when(text.rlike(r"\A\d++\z"), text.try_cast(data_type)).when(
        text.rlike(_NUMBER), as_integer
    )
