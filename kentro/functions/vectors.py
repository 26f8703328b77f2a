"""Arithmetic on ``array<double>`` columns. The shorter of two vectors is padded with zeros."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Return true for a finite number and false for null, NaN or infinity."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def is_valid(vector: Column | str) -> Column:
    """Return true for a non-empty vector of finite numbers and false otherwise."""
    # array_contains is null if the array has a null element; array_max is null if it is empty.
    # Unlike forall(), both support whole-stage code generation.
    all_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return F.coalesce(all_finite, F.lit(False))


def _or_zero(component: Column) -> Column:
    return F.coalesce(component, F.lit(0.0))


def add(left: Column | str, right: Column | str) -> Column:
    """Add two vectors element-wise, zero-padding the shorter one."""
    return F.zip_with(left, right, lambda x, y: F.coalesce(x + y, x, y))


def subtract(left: Column | str, right: Column | str) -> Column:
    """Subtract ``right`` from ``left`` element-wise, zero-padding the shorter vector."""
    return F.zip_with(left, right, lambda x, y: _or_zero(x) - _or_zero(y))


def scale(vector: Column | str, factor: Column | float) -> Column:
    """Multiply each component by ``factor``."""
    return F.transform(vector, lambda x: x * factor)


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm, summing the squares from left to right."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return norm(subtract(left, right))


def collect_in_order(value: Column | str, sort_key: Column | str) -> Column:
    """Collect a group's values into an array sorted by ``sort_key``. Group size must be bounded."""
    pair = F.named_struct(F.lit("order"), sort_key, F.lit("value"), value)
    return F.sort_array(F.collect_list(pair))["value"]
