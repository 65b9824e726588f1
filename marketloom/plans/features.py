"""Forecasting features over long sales.

All per-series features share one window partitioning (the series key), so
Spark sorts each partition once by date and evaluates every lag and rolling
frame in the same pass; the long table itself is never reshuffled.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.prefix import rank_in_groups
from marketloom.plans import demand
from marketloom.sources.stored import store_rows

LAGS = (7, 14, 28, 91, 364)
ROLL_WINDOWS = (7, 28)
SHIFTED_WINDOWS = (7, 14, 28, 91)
SHIFT = 7
FOURIER_ORDER = 3
CODE_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.withColumns({
        "day_of_week": F.weekday(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_year": F.dayofyear(d),
        "week_of_year": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": F.when(F.weekday(d) >= 5, 1).otherwise(0),
    })


def add_fourier(df: DataFrame, order: int = FOURIER_ORDER, date_col: str = "date",
                weekly_basis: str = "day_of_week") -> DataFrame:
    """Sine/cosine terms; the weekly period runs on day of week (or day of year)."""
    d = F.col(date_col)
    weekly_t = F.weekday(d) if weekly_basis == "day_of_week" else F.dayofyear(d)
    annual_t = F.dayofyear(d)
    cols = {}
    for k in range(1, order + 1):
        cols[f"fourier_weekly_sin_{k}"] = F.sin(2 * math.pi * k * weekly_t / 7.0)
        cols[f"fourier_weekly_cos_{k}"] = F.cos(2 * math.pi * k * weekly_t / 7.0)
        cols[f"fourier_annual_sin_{k}"] = F.sin(2 * math.pi * k * annual_t / 365.25)
        cols[f"fourier_annual_cos_{k}"] = F.cos(2 * math.pi * k * annual_t / 365.25)
    return df.withColumns(cols)


def add_lags(df: DataFrame, lags=LAGS, target: str = "sales") -> DataFrame:
    w = demand.series_window()
    return df.withColumns({f"{target}_lag_{k}": F.lag(target, k).over(w) for k in lags})


def add_running_totals(df: DataFrame, target: str = "sales", prefix: str = "_run") -> DataFrame:
    """Running count, sum and sum of squares of the non-null ``target`` values of each series.

    A frame from the series start to the current row is evaluated
    incrementally, so these cost O(1) per row; every trailing-window mean and
    deviation is then a difference of two lagged running totals. Integer
    sales keep the sums exact.
    """
    w = demand.series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.col(target).cast("double")
    return df.withColumns({
        f"{prefix}_n": F.count(x).over(w),
        f"{prefix}_s": F.coalesce(F.sum(x).over(w), F.lit(0.0)),
        f"{prefix}_q": F.coalesce(F.sum(x * x).over(w), F.lit(0.0)),
    })


def _add_earlier_totals(df: DataFrame, rows, prefix: str = "_run") -> DataFrame:
    """Each running total as it stood each of ``rows`` rows earlier (0 before the series starts).

    Windows that end or start at the same row share these columns, so no lag is evaluated twice.
    """
    w = demand.series_window()
    return df.withColumns({f"{prefix}_{t}_{k}": F.coalesce(F.lag(f"{prefix}_{t}", k).over(w), F.lit(0))
                           for t in ("n", "s", "q") for k in sorted(set(rows))})


def _frame_stats(near: int, far: int, prefix: str = "_run"):
    """(count, mean, sample deviation) of the non-null values in rows t-far+1 .. t-near, from ``_add_earlier_totals``."""
    n, s, q = (F.col(f"{prefix}_{t}_{near}") - F.col(f"{prefix}_{t}_{far}") for t in ("n", "s", "q"))
    mean = F.when(n > 0, s / n)
    var = F.when(n > 1, F.greatest((n * q - s * s) / (n * (n - 1)), F.lit(0.0)))
    return n, mean, F.sqrt(var)


def add_rolling(df: DataFrame, windows=ROLL_WINDOWS, target: str = "sales") -> DataFrame:
    """Mean and sample deviation over the previous w rows, current row excluded."""
    out = _add_earlier_totals(add_running_totals(df, target), [1, *(wdw + 1 for wdw in windows)])
    cols = {}
    for wdw in windows:
        _, mean, std = _frame_stats(1, wdw + 1)
        cols[f"{target}_roll_{wdw}_mean"] = mean
        cols[f"{target}_roll_{wdw}_std"] = std
    return out.withColumns(cols).select(*df.columns, *cols)


def add_rolling_aggregates(df: DataFrame, windows=ROLL_WINDOWS, target: str = "sales") -> DataFrame:
    """Minimum, maximum, sum, count and median of the non-null values in the previous w rows, current row excluded.

    Frames are sorted for their median row by row, so windows should stay at weeks or months of days.
    """
    cols = {}
    for width in windows:
        frame = demand.series_window().rowsBetween(-width, -1)
        ordered = F.array_sort(F.collect_list(target).over(frame))
        n = F.size(ordered)
        middle = (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2
        cols |= {f"{target}_roll_{width}_{name}": of(target).over(frame) for name, of in (
            ("min", F.min), ("max", F.max), ("sum", F.sum), ("count", F.count))}
        cols[f"{target}_roll_{width}_median"] = F.when(n > 0, middle)
    return df.withColumns(cols)


def add_rolling_shifted(df: DataFrame, windows=SHIFTED_WINDOWS, shift: int = SHIFT,
                        target: str = "sales", block: int = 7) -> DataFrame:
    """Mean, sample deviation and max of rows t-shift-w+1 .. t-shift, needing max(1, w//2) values.

    Means and deviations come from running totals. A maximum over a window
    whose width is a multiple of ``block`` is the largest of the block-wide
    maxima ending every ``block`` rows inside it, so no frame wider than
    ``block`` rows is ever re-aggregated.
    """
    out = _add_earlier_totals(add_running_totals(df, target), [shift, *(shift + wdw for wdw in windows)])
    w = demand.series_window()
    blocked = all(wdw % block == 0 for wdw in windows)
    if blocked:
        out = out.withColumn("_run_m", F.max(F.col(target).cast("double")).over(
            w.rowsBetween(-(block - 1), Window.currentRow)))
        out = out.withColumns({f"_run_m_{k}": F.lag("_run_m", shift + block * k).over(w) for k in range(max(windows) // block)})
    cols = {}
    for wdw in windows:
        n, mean, std = _frame_stats(shift, shift + wdw)
        enough = n >= max(1, wdw // 2)
        cols[f"{target}_rmean_{wdw}"] = F.when(enough, mean)
        cols[f"{target}_rstd_{wdw}"] = F.when(enough & (n >= 2), std)
        if blocked:
            parts = [F.col(f"_run_m_{k}") for k in range(wdw // block)]
            biggest = parts[0] if len(parts) == 1 else F.greatest(*parts)
        else:
            biggest = F.max(F.col(target).cast("double")).over(w.rowsBetween(-(shift + wdw - 1), -shift))
        cols[f"{target}_rmax_{wdw}"] = F.when(enough, biggest)
    return out.withColumns(cols).select(*df.columns, *cols)


def add_price(df: DataFrame, ref_window: int = 28) -> DataFrame:
    frame = demand.series_window().rowsBetween(-ref_window, -1)
    ref = F.avg("sell_price").over(frame)
    out = df.withColumn(f"price_ref_{ref_window}", ref)
    r = F.col(f"price_ref_{ref_window}")
    return out.withColumns({
        "price_change_pct": (F.col("sell_price") - r) / F.greatest(r, F.lit(1e-6)),
        "is_price_discount": F.when(F.col("sell_price") < r * 0.99, 1).otherwise(0),
    })


def add_event_flags(df: DataFrame) -> DataFrame:
    has = F.col("event_name_1").isNotNull() & (F.col("event_name_1") != "")
    snap = (F.when(F.col("state_id") == "CA", F.col("snap_CA"))
            .when(F.col("state_id") == "TX", F.col("snap_TX"))
            .when(F.col("state_id") == "WI", F.col("snap_WI")))
    return df.withColumns({"has_event": F.when(has, 1).otherwise(0), "snap_day": snap})


def code_table(series: DataFrame, columns=CODE_COLUMNS) -> DataFrame:
    """(column_name, value, code): 0-based position in binary string order."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns if c in series.columns])
    allv = series.select(F.explode(cells).alias("_cell")).select("_cell.*").where(F.col("value").isNotNull()).distinct()
    return rank_in_groups(allv, ["column_name"], [("value", True)]).select("column_name", "value", (F.col("rank") - 1).alias("code"))


def apply_codes(df: DataFrame, codes: DataFrame, columns=CODE_COLUMNS) -> DataFrame:
    """Attach ``<col>_code``; unseen values get the number of known values."""
    sizes = codes.agg(*[F.count_if(F.col("column_name") == c).cast("int").alias(f"_{c}_n") for c in columns])
    out = df.crossJoin(F.broadcast(sizes))
    for c in columns:
        lookup = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_{c}_code"))
        out = out.join(lookup, c, "left").withColumn(f"{c}_code", F.coalesce(F.col(f"_{c}_code"), F.col(f"_{c}_n"))).drop(
            f"_{c}_code", f"_{c}_n")
    return out


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales(spark, folder)
    return add_calendar(long).select("id", "date", "day_of_week", "day_of_month", "day_of_year",
                                     "week_of_year", "month", "quarter", "year", "is_weekend")


def fourier_features(spark: SparkSession, folder: str) -> DataFrame:
    dates = demand.long_sales(spark, folder).select("date").distinct()
    return add_fourier(dates)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales(spark, folder)
    return add_lags(long).select("id", "date", "sales", *[f"sales_lag_{k}" for k in LAGS])


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales(spark, folder)
    cols = [f"sales_roll_{w}_{s}" for w in ROLL_WINDOWS for s in ("mean", "std")]
    return add_rolling(long).select("id", "date", *cols)


def rolling_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing minimum, maximum, sum, count and median of each series' sales over the previous 7 and 28 rows."""
    cols = [f"sales_roll_{w}_{s}" for w in ROLL_WINDOWS for s in ("min", "max", "sum", "count", "median")]
    return add_rolling_aggregates(demand.long_sales(spark, folder)).select("id", "date", *cols)


def rolling_shifted(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales(spark, folder)
    cols = [f"sales_r{s}_{w}" for w in SHIFTED_WINDOWS for s in ("mean", "std", "max")]
    return add_rolling_shifted(long).select("id", "date", *cols)


def price_features(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales_enriched(spark, folder)
    return add_price(long).select("id", "date", "sell_price", "price_ref_28", "price_change_pct",
                                  "is_price_discount")


def event_flags(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales_enriched(spark, folder)
    return add_event_flags(long).select("id", "date", "has_event", "snap_day")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    series = demand.wide_series(spark, folder).select(*demand.HIERARCHY)
    return code_table(series)


def stored_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code table, computed once and stored in the shared work folder.

    Every code column is looked up in it twice; unstored, each lookup would rescan and deduplicate the
    wide sales table. Spark knows the size of stored tables, so it can send small ones to the long sales
    rather than move all of those once per code column.
    """
    from marketloom.session import run_path
    return store_rows(category_codes(spark, folder), run_path(spark, "category_codes"))


FEATURE_ORDER = (
    ["day_of_week", "day_of_month", "day_of_year", "week_of_year", "month", "quarter", "year", "is_weekend"]
    + [f"fourier_{p}_{f}_{k}" for k in range(1, FOURIER_ORDER + 1) for p in ("weekly", "annual")
       for f in ("sin", "cos")]
    + [f"sales_lag_{k}" for k in LAGS]
    + [f"sales_r{s}_{w}" for w in SHIFTED_WINDOWS for s in ("mean", "std", "max")]
    + ["price_change_pct", "is_price_discount", "has_event", "snap_day"]
    + [f"{c}_code" for c in CODE_COLUMNS]
)


SALES_FEATURES = [c for c in FEATURE_ORDER if c.startswith("sales_")]
FIXED_FEATURES = [c for c in FEATURE_ORDER if not c.startswith("sales_")]


def fixed_features(long_enriched: DataFrame, codes: DataFrame) -> DataFrame:
    """Features that do not depend on sales: calendar, Fourier, price, event and code columns."""
    return apply_codes(add_event_flags(add_price(add_fourier(add_calendar(long_enriched)))), codes)


def sales_features(long: DataFrame, first: dt.date | None = None) -> DataFrame:
    """Features computed from past sales: lags and shifted rolling statistics.

    With ``first``, only rows from that date on are returned. Rolling statistics reach back fewer rows than
    the longest lag, so the rows before their reach are dropped once the lags are known.
    """
    lagged = add_lags(long)
    if first is None:
        return add_rolling_shifted(lagged)
    reach = F.lead("date", SHIFT + max(SHIFTED_WINDOWS)).over(demand.series_window())
    near = lagged.withColumn("_reached", reach).where(F.coalesce(F.col("_reached") >= F.lit(first), F.lit(True))).drop("_reached")
    return add_rolling_shifted(near).where(F.col("date") >= F.lit(first))


def history_features(long_enriched: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Event flags and every feature that looks back over a series; rows without every lag dropped."""
    df = add_price(add_rolling_shifted(add_lags(add_event_flags(long_enriched))))
    return df.dropna(subset=[f"sales_lag_{k}" for k in LAGS]) if drop_incomplete else df


def add_day_and_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """The features that need no other row: calendar, Fourier terms and codes."""
    return apply_codes(add_fourier(add_calendar(df)), codes)


def build_matrix(long_enriched: DataFrame, codes: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """All feature groups; windows come first, so that they carry narrow rows."""
    return add_day_and_codes(history_features(long_enriched, drop_incomplete), codes)


def forecast_matrix(spark: SparkSession, folder: str) -> DataFrame:
    long = demand.long_sales_enriched(spark, folder)
    codes = stored_codes(spark, folder)
    return build_matrix(long, codes).select("id", "date", "sales", *FEATURE_ORDER)
