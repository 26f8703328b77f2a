"""Format vectors as strings that round-trip without loss of precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JVMs before version 19 format some doubles with more digits than necessary. This only affects
# output with 16 or more digits and subnormal numbers.
_MAYBE_NOT_SHORTEST_PATTERN = r"[0-9.]{17}|E-3[0-9]{2}"
# Jackson is bundled with Spark and formats doubles the same way as newer JVMs.
_NUMBER_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"
# Below this threshold, Jackson emits two digits even when one is enough to round-trip.
_SINGLE_DIGIT_THRESHOLD = 1e-321


def _format_shortest(number: Column) -> Column:
    """Format ``number`` with the fewest digits that round-trip, breaking ties by closest value."""
    one_digit = F.replace(F.printf(F.lit("%.0E"), number), F.lit("E"), F.lit(".0E"))
    is_below_threshold = (number != 0) & (F.abs(number) < _SINGLE_DIGIT_THRESHOLD)
    formatted = F.java_method(
        F.lit(_NUMBER_FORMATTER_CLASS), F.lit("toString"), number, F.lit(True)
    )
    return F.when(
        is_below_threshold & (one_digit.cast("double") == number), one_digit
    ).otherwise(formatted)


def format_array(strings: Column) -> Column:
    """Format an array of strings as ``[a, b]``."""
    return F.concat(F.lit("["), F.array_join(strings, ", "), F.lit("]"))


def format_vector(vector: Column) -> Column:
    """Format a vector as ``[1.0, -0.25, 1.0E7]``, using the fewest digits that round-trip.

    Zero and magnitudes in [0.001, 10^7) use decimal notation; other values use scientific notation.
    """
    default_text = vector.cast("string")
    shortest_text = format_array(F.transform(vector, _format_shortest))
    return F.when(
        default_text.contains("E") & default_text.rlike(_MAYBE_NOT_SHORTEST_PATTERN),
        shortest_text,
    ).otherwise(default_text)


def format_assignment(
    center_id: Column, vector: Column, vector_first: bool = False
) -> Column:
    """A point and its center as ``(3,[1.0, 2.0])``, or as ``([1.0, 2.0],3)``."""
    fields = [center_id.cast("string"), format_vector(vector)]
    first, second = reversed(fields) if vector_first else fields
    return F.concat(F.lit("("), first, F.lit(","), second, F.lit(")"))
