"""Deterministic hash uniforms for reproducible sampling.

Every random step (splits, folds, masks, random scores, nested samples) draws
from one uniform in [0, 1) computed from the row's keys, so a split does not
depend on partitioning, row order or the number of executors:

    u(seed, salt, k1, k2, ...) = int(first 8 hex digits of md5("seed:salt:k1:k2..."), 16) / 2^32

Each purpose passes its own salt so that draws for different purposes are
independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_text(key) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def hash_uniform(seed: int, salt: str, *keys) -> Column:
    """Uniform in [0, 1) from md5 of 'seed:salt:key...' (keys as column names or Columns)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[_as_text(k) for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(TWO_POW_32)


def duckdb_hash_uniform(seed: int, salt: str, *keys: str) -> str:
    """The same uniform as a DuckDB SQL expression, for cross-checking queries."""
    parts = ", ".join([f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(('0x' || substr(md5(concat_ws(':', {parts})), 1, 8))::BIGINT / 4294967296.0)"
