"""Column helpers that keep work inside Spark's generated code.

Rounding uses ``floor(x * 10^n + 0.5) / 10^n`` (half up), which behaves the
same in Spark and DuckDB, unlike their built-in ``round`` on binary ties.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col, places: int) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_div(num, den) -> Column:
    """num / den, null when den is 0 or null (no error under ANSI mode)."""
    return F.try_divide(num, den)


def sigmoid(col) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))


def seeded_uniform(key, seed) -> Column:
    """A value in [0, 1) that depends only on (seed, key).

    The first 32 bits of md5(seed ':' key) over 2^32, so membership in a sample or
    a split does not depend on file order or partitioning.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def seeded_uniform_sql(key_sql: str, seed) -> str:
    """The same value as DuckDB SQL text, for reference queries."""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT"
            f" / 4294967296.0)")


def z_value(level: float) -> float:
    """Standard normal quantile of a parameter (computed once, used as a literal)."""
    if not 0.0 < level < 1.0:
        raise ValueError(f"level must lie in (0, 1), got {level}")
    return NormalDist().inv_cdf(level)


# Wichura (1988), algorithm AS 241 (PPND16): coefficients of the three rational
# approximations of the standard normal quantile, lowest power first.
_AS241_A = [3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3,
            1.3731693765509461125e4, 4.5921953931549871457e4, 6.7265770927008700853e4,
            3.3430575583588128105e4, 2.5090809287301226727e3]
_AS241_B = [1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
            2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4,
            5.2264952788528545610e3]
_AS241_C = [1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0,
            3.64784832476320460504e0, 1.27045825245236838258e0, 2.41780725177450611770e-1,
            2.27238449892691845833e-2, 7.74545014278341407640e-4]
_AS241_D = [1.0, 2.05319162663775882187e0, 1.67638483018380384940e0,
            6.89767334985100004550e-1, 1.48103976427480074590e-1, 1.51986665636164571966e-2,
            5.47593808499534494600e-4, 1.05075007164441684324e-9]
_AS241_E = [6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0,
            2.96560571828504891230e-1, 2.65321895265761230930e-2, 1.24266094738807843860e-3,
            2.71155556874348757815e-5, 2.01033439929228813265e-7]
_AS241_F = [1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1,
            1.48753612908506148525e-2, 7.86869131145613259100e-4, 1.84631831751005468180e-5,
            1.42151175831644588870e-7, 2.04426310338993978564e-15]


def _dbl(x: float) -> str:
    """A double literal in both Spark SQL and DuckDB (scientific form is never decimal)."""
    return "%.17e" % float(x)


def _horner_sql(coefs, var: str) -> str:
    expr = _dbl(coefs[-1])
    for c in reversed(coefs[:-1]):
        expr = f"({expr} * {var} + {_dbl(c)})"
    return expr


def normal_quantile_sql(p: str) -> str:
    """SQL text (valid in Spark SQL and DuckDB) for the normal quantile of ``p``.

    Used where the probability varies per row, such as per-request service levels.
    Values outside (0, 1) give null.
    """
    p = f"CAST({p} AS DOUBLE)"
    q = f"({p} - {_dbl(0.5)})"
    r1 = f"({_dbl(0.180625)} - {q} * {q})"
    central = f"({q} * {_horner_sql(_AS241_A, r1)} / {_horner_sql(_AS241_B, r1)})"
    tail_r = f"sqrt(-ln(CASE WHEN {q} < 0 THEN {p} ELSE {_dbl(1.0)} - {p} END))"
    near = f"({tail_r} - {_dbl(1.6)})"
    far = f"({tail_r} - {_dbl(5.0)})"
    tail = (f"(CASE WHEN {tail_r} <= {_dbl(5.0)} THEN {_horner_sql(_AS241_C, near)} / {_horner_sql(_AS241_D, near)}"
            f" ELSE {_horner_sql(_AS241_E, far)} / {_horner_sql(_AS241_F, far)} END)")
    return (f"(CASE WHEN {p} IS NULL OR {p} <= {_dbl(0.0)} OR {p} >= {_dbl(1.0)} THEN NULL"
            f" WHEN abs({q}) <= {_dbl(0.425)} THEN {central}"
            f" WHEN {q} < 0 THEN -{tail} ELSE {tail} END)")


def normal_quantile(col_name: str) -> Column:
    return F.expr(normal_quantile_sql(f"`{col_name}`"))


def linspace(start: float, stop: float, num: int) -> list[float]:
    """Evenly spaced values, endpoints included (the grid of parameter sweeps)."""
    if num == 1:
        return [float(start)]
    step = (stop - start) / (num - 1)
    return [start + i * step for i in range(num - 1)] + [float(stop)]


TWO_PI = 2.0 * math.pi
