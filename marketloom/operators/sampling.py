"""Exact-size seeded samples without collecting rows.

Rows are ordered by a seeded hash of their key (ties by the key), ranked
with the ordered-prefix operator, and the first ``k`` form the sample. The
sample therefore has exactly ``k`` rows, does not depend on file order or
partitioning, and a larger share always contains a smaller one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.functions.columns import seeded_uniform
from marketloom.operators.prefix import ordered_prefix


def sample_size(n: int, share: float, min_rows: int = 1) -> int:
    """max(min_rows, floor(share * n)), never above n."""
    if not 0.0 <= share <= 1.0:
        raise ValueError(f"share must lie in [0, 1], got {share}")
    return min(n, max(min_rows, math.floor(share * n)))


def exact_sample(df: DataFrame, key: str, share: float, seed: str, flag: str = "sampled",
                 min_rows: int = 1) -> DataFrame:
    """Add boolean ``flag``: true for exactly sample_size(n, share) rows, chosen by seeded hash."""
    n = df.count()
    k = sample_size(n, share, min_rows)
    ranked = ordered_prefix(df.withColumn("_u", seeded_uniform(key, seed)), [("_u", True), (key, True)],
                            rank_col="_rank")
    return ranked.withColumn(flag, F.col("_rank") <= k).drop("_u", "_rank")
