"""Deterministic random numbers derived from row ids, reproducible across retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# 13 hex digits are 52 bits, which a double can represent exactly.
_HEX_DIGITS = 13


def uniform_draw(id_col: str, stage: int, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) from the leading digits of ``MD5('<seed>:<stage>:<id>')``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{stage}:"), F.col(id_col).cast("string")))
    hash_value = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
    return hash_value / float(16**_HEX_DIGITS)
