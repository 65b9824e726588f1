"""Baseline forecasters, accuracy metrics, walk-forward backtests and interval forecasts.

Forecasts are computed per series from a bounded history tail, so the work
per series is constant however long the history grows. Metrics on daily
totals aggregate first (one row per day) and then compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.operators.prefix import exact_quantiles
from marketloom.plans import demand
from marketloom.plans.demand import SERIES

TEST_DAYS = 28
SEASON = 7
MA_WINDOW = 28
Z80 = 1.282  # half-width of an 80% normal interval in standard deviations, as used for intervals


def floor0(col):
    """Clip below at 0 but keep nulls (greatest(null, 0) would give 0)."""
    return F.when(col.isNotNull(), F.greatest(col, F.lit(0.0)))


def split_long(spark: SparkSession, folder: str, test_days: int = TEST_DAYS) -> DataFrame:
    return demand.with_split(demand.long_sales(spark, folder), test_days)


def _test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("part") == "test").select(*SERIES, "date", F.col("sales").alias("actual"))


def naive_forecast(split: DataFrame) -> DataFrame:
    train = split.where((F.col("part") == "train") & F.col("sales").isNotNull())
    last = train.groupBy(*SERIES).agg(F.max_by("sales", "date").cast("double").alias("_last"))
    out = _test_rows(split).join(last, SERIES, "left")
    return out.withColumn("forecast", floor0(F.col("_last"))).drop("_last")


def seasonal_naive_forecast(split: DataFrame, season: int = SEASON) -> DataFrame:
    train = split.where(F.col("part") == "train")
    last = train.groupBy(*SERIES).agg(F.max("date").alias("_last"))
    test = _test_rows(split).join(last, SERIES, "left")
    gap = F.greatest(F.datediff("date", "_last"), F.lit(1))
    test = test.withColumn("_src", F.date_sub("date", (F.ceil(gap / season) * season).cast("int")))
    recent = train.join(last, SERIES).where(F.col("date") > F.date_sub("_last", season)).select(
        *SERIES, F.col("date").alias("_src"), F.col("sales").cast("double").alias("_v"))
    out = test.join(recent, SERIES + ["_src"], "left")
    return out.withColumn("forecast", floor0(F.col("_v"))).drop("_last", "_src", "_v")


def moving_average_forecast(split: DataFrame, window: int = MA_WINDOW) -> DataFrame:
    train = split.where(F.col("part") == "train")
    tail = demand.tail_rows(train, window)
    avg = tail.groupBy(*SERIES).agg(F.avg("sales").alias("_ma"))
    out = _test_rows(split).join(avg, SERIES, "left")
    return out.withColumn("forecast", floor0(F.col("_ma"))).drop("_ma")


def _public(df: DataFrame) -> DataFrame:
    return df.select("id", "date", F.col("actual").cast("int"), F.col("forecast").cast("double"))


def forecast_naive(spark: SparkSession, folder: str) -> DataFrame:
    return _public(naive_forecast(split_long(spark, folder)))


def forecast_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    return _public(seasonal_naive_forecast(split_long(spark, folder)))


def forecast_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return _public(moving_average_forecast(split_long(spark, folder)))


def _ratio_rule(num, den):
    """0/0 -> 0, x/0 -> infinity, else num/den."""
    return (F.when((den == 0) & (num == 0), F.lit(0.0))
            .when(den == 0, F.lit(float("inf"))).otherwise(num / den))


def daily_total_metrics(forecasts: DataFrame, seasonal: DataFrame, train_totals: DataFrame,
                        model_col: str = "model", season: int = SEASON) -> DataFrame:
    """WMAPE, MASE (against seasonal naive totals) and RMSSE of daily totals per model.

    ``forecasts`` has (model, date, actual, forecast); ``seasonal`` has
    (date, seasonal); ``train_totals`` has (date, units) over training days.
    """
    day = forecasts.groupBy(model_col, "date").agg(
        F.coalesce(F.sum("actual"), F.lit(0)).cast("double").alias("a"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("f"))
    seas = seasonal.groupBy("date").agg(F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("s"))
    day = day.join(seas, "date", "left")
    prev = train_totals.select(F.date_add("date", season).alias("date"), F.col("units").alias("_prev"))
    diffs = train_totals.join(prev, "date").agg(
        F.avg(F.pow(F.col("units") - F.col("_prev"), 2)).alias("scale"))
    per = day.groupBy(model_col).agg(
        F.sum(F.abs(F.col("a") - F.col("f"))).alias("_abs"), F.sum(F.abs("a")).alias("_den"),
        F.avg(F.abs(F.col("a") - F.col("f"))).alias("_mae"), F.avg(F.abs(F.col("a") - F.col("s"))).alias("_smae"),
        F.avg(F.pow(F.col("a") - F.col("f"), 2)).alias("_mse"))
    per = per.crossJoin(diffs)
    return per.select(
        model_col,
        F.try_divide(F.col("_abs"), F.col("_den")).alias("wmape"),
        _ratio_rule(F.col("_mae"), F.col("_smae")).alias("mase"),
        F.sqrt(_ratio_rule(F.col("_mse"), F.col("scale"))).alias("rmsse"))


def baseline_forecasts(split: DataFrame) -> dict[str, DataFrame]:
    return {
        "Naive": naive_forecast(split),
        "SeasonalNaive(m=7)": seasonal_naive_forecast(split),
        "MovingAverage(28d)": moving_average_forecast(split),
    }


def forecast_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    split = split_long(spark, folder).persist()
    models = baseline_forecasts(split)
    stacked = None
    for name, df in models.items():
        part = df.select(F.lit(name).alias("model"), "date", "actual", "forecast")
        stacked = part if stacked is None else stacked.unionByName(part)
    train_totals = demand.daily_totals(split.where(F.col("part") == "train"))
    return ranked_models(daily_total_metrics(stacked, models["SeasonalNaive(m=7)"], train_totals))


def ranked_models(metrics: DataFrame) -> DataFrame:
    """``metrics``, one row per model, with ``rank`` by WMAPE; missing ones last, ties by name."""
    rank = F.row_number().over(Window.orderBy(F.col("wmape").asc_nulls_last(), "model"))
    return metrics.withColumn("rank", rank.cast("int"))


def series_wmape(spark: SparkSession, folder: str) -> DataFrame:
    fc = moving_average_forecast(split_long(spark, folder)).where(F.col("actual").isNotNull())
    per = fc.groupBy("id").agg(
        F.sum("actual").cast("long").alias("volume"),
        F.sum(F.abs(F.col("actual") - F.coalesce(F.col("forecast"), F.lit(0.0)))).alias("_err"))
    per = per.where(F.col("volume") > 0).select(
        "id", F.lit(None).cast("string").alias("stat"), "volume", (F.col("_err") / F.col("volume")).alias("wmape"))
    q = exact_quantiles(per, ["wmape"], [0.5, 0.75, 0.9]).select(F.coalesce("wmape", F.array_repeat(F.lit(None).cast("double"), 3)).alias("_q"))
    stats = q.select(F.inline(F.arrays_zip(F.array(F.lit("median"), F.lit("p75"), F.lit("p90")).alias("stat"),
                                           F.col("_q").alias("wmape"))))
    stats = stats.select(F.lit(None).cast("string").alias("id"), "stat", F.lit(None).cast("long").alias("volume"),
                         "wmape")
    return per.unionByName(stats)


def series_scale(train: DataFrame, season: int = SEASON) -> DataFrame:
    """Mean squared season-lag difference of each series' non-null training values.

    With n <= season values the lag becomes max(1, n - 1), i.e. last minus first.
    """
    vals = train.where(F.col("sales").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("date")
    vals = vals.withColumn("_d", F.col("sales") - F.lag("sales", season).over(w))
    return vals.groupBy(*SERIES).agg(
        F.count("sales").alias("_n"), F.avg(F.pow("_d", 2)).alias("_long"),
        F.max_by("sales", "date").alias("_lastv"), F.min_by("sales", "date").alias("_firstv"),
    ).select(*SERIES, F.when(F.col("_n") > season, F.col("_long"))
             .when(F.col("_n") >= 2, F.pow(F.col("_lastv") - F.col("_firstv"), 2).cast("double"))
             .alias("scale"))


def series_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    split = split_long(spark, folder)
    ma = moving_average_forecast(split)
    sn = seasonal_naive_forecast(split).select(*SERIES, "date", F.col("forecast").alias("s"))
    rows = ma.join(sn, SERIES + ["date"]).where(
        F.col("actual").isNotNull() & F.col("forecast").isNotNull() & F.col("s").isNotNull())
    per = rows.groupBy(*SERIES).agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("_mae"),
        F.avg(F.abs(F.col("actual") - F.col("s"))).alias("_smae"),
        F.avg(F.pow(F.col("actual") - F.col("forecast"), 2)).alias("_mse"))
    per = per.join(series_scale(split.where(F.col("part") == "train")), SERIES, "left")
    return per.select("id", _ratio_rule(F.col("_mae"), F.col("_smae")).alias("mase"),
                      F.sqrt(_ratio_rule(F.col("_mse"), F.col("scale"))).alias("rmsse"))


# ---------------------------------------------------------------- backtests

def fold_grid(long: DataFrame, horizon: int = 28, min_train: int = 365, step: int = 28) -> DataFrame:
    """(fold, date, role) over the full min..max date grid; complete test horizons only."""
    span = long.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    n_days = F.datediff("_hi", "_lo") + 1
    n_folds = (F.floor((n_days - min_train - horizon) / step) + 1).cast("int")
    folds = span.where(n_folds >= 1).select(
        "_lo", F.explode(F.sequence(F.lit(0), n_folds - 1)).alias("fold"))
    folds = folds.withColumn("_train", (F.col("fold") * step + min_train).cast("int"))
    days = folds.select("fold", "_lo", "_train", F.explode(
        F.sequence(F.lit(0), (F.col("_train") + horizon - 1).cast("int"))).alias("_off"))
    return days.select(F.col("fold").cast("int"), F.date_add("_lo", F.col("_off")).alias("date"),
                       F.when(F.col("_off") < F.col("_train"), "train").otherwise("test").alias("role"),
                       (F.col("_train") - F.col("_off")).alias("_before_end"))


def walk_forward_folds(spark: SparkSession, folder: str, horizon: int = 28, min_train: int = 365,
                       step: int = 28) -> DataFrame:
    grid = fold_grid(demand.long_sales(spark, folder).select("date"), horizon, min_train, step)
    return grid.select("fold", "date", "role")


def moving_average_backtest(long: DataFrame, horizon: int = 28, min_train: int = 365, step: int = 28,
                            window: int = MA_WINDOW) -> DataFrame:
    """All folds in one plan: each fold needs only its test days and the last ``window`` train days.

    The long panel holds one row per series and day, so the last ``window``
    train rows are the last ``window`` train dates. The (fold, date) table has
    at most folds x (horizon + window) rows.
    """
    grid = fold_grid(long.select("date"), horizon, min_train, step)
    needed = grid.where((F.col("role") == "test") | (F.col("_before_end") <= window)).select(
        "fold", "date", "role")
    rows = long.select(*SERIES, "date", "sales").join(F.broadcast(needed), "date")
    tail = rows.where(F.col("role") == "train").groupBy("fold", *SERIES).agg(F.avg("sales").alias("_ma"))
    test = rows.where(F.col("role") == "test")
    out = test.join(tail, ["fold"] + SERIES, "left")
    return out.select("fold", "id", "date", F.col("sales").alias("actual"),
                      floor0(F.col("_ma")).alias("forecast"))


def backtest(spark: SparkSession, folder: str) -> DataFrame:
    return moving_average_backtest(demand.long_sales(spark, folder))


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    bt = backtest(spark, folder)
    day = bt.groupBy("fold", "date").agg(
        F.coalesce(F.sum("actual"), F.lit(0)).cast("double").alias("a"),
        F.coalesce(F.sum("forecast"), F.lit(0.0)).alias("f"))
    per = day.groupBy("fold").agg(
        F.try_divide(F.sum(F.abs(F.col("a") - F.col("f"))), F.sum(F.abs("a"))).alias("wmape"))
    overall = per.agg(F.avg("wmape").alias("wmape"), F.stddev_samp("wmape").alias("wmape_std"))
    return per.select("fold", "wmape", F.lit(None).cast("double").alias("wmape_std")).unionByName(
        overall.select(F.lit(None).cast("int").alias("fold"), "wmape", "wmape_std"))


# ------------------------------------------------------- interval forecasts

def interval_forecasts(split: DataFrame) -> DataFrame:
    """Moving-average point forecast with 0.1 / 0.9 training percentiles as bounds.

    Bounds are widened to contain the forecast; series without non-null
    training sales are left out.
    """
    train = split.where((F.col("part") == "train") & F.col("sales").isNotNull())
    bounds = train.groupBy(*SERIES).agg(
        F.percentile("sales", F.array(F.lit(0.1), F.lit(0.9))).alias("_q"))
    ma = moving_average_forecast(split)
    out = ma.join(bounds, SERIES)
    return out.select(
        *SERIES, "date", "actual", "forecast",
        F.least(F.col("_q")[0], F.col("forecast")).alias("lower_80"),
        F.greatest(F.col("_q")[1], F.col("forecast")).alias("upper_80"))


def profile_from_intervals(intervals: DataFrame) -> DataFrame:
    per = intervals.groupBy(*SERIES).agg(
        F.avg("forecast").alias("mu"), F.avg("lower_80").alias("_lo"), F.avg("upper_80").alias("_hi"))
    sigma_raw = (F.col("_hi") - F.col("_lo")) / 2.0 / Z80
    return per.select(*SERIES, "mu", F.greatest(sigma_raw, F.lit(1e-9)).alias("sigma"),
                      (sigma_raw / (F.col("mu") + 1e-9)).alias("cv"))


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    iv = interval_forecasts(split_long(spark, folder))
    rows = iv.where(F.col("actual").isNotNull())
    cov = rows.agg(F.avg(F.when((F.col("lower_80") <= F.col("actual")) & (F.col("actual") <= F.col("upper_80")),
                                1.0).otherwise(0.0)).alias("coverage"))
    day = iv.groupBy("date").agg(F.coalesce(F.sum("actual"), F.lit(0)).cast("double").alias("a"),
                                 F.sum("forecast").alias("f"))
    sd = day.agg(F.stddev_samp(F.col("a") - F.col("f")).alias("resid_std"))
    inside = day.crossJoin(sd).agg(F.avg(F.when(
        (F.greatest(F.col("f") - Z80 * F.col("resid_std"), F.lit(0.0)) <= F.col("a"))
        & (F.col("a") <= F.col("f") + Z80 * F.col("resid_std")), 1.0).otherwise(0.0)).alias("total_coverage"))
    return cov.crossJoin(sd).crossJoin(inside)


def pinball_loss(spark: SparkSession, folder: str) -> DataFrame:
    iv = interval_forecasts(split_long(spark, folder)).where(F.col("actual").isNotNull())

    def loss(q, f):
        e = F.col("actual") - F.col(f)
        return F.avg(F.when(e >= 0, e * q).otherwise(e * (q - 1.0)))

    return iv.agg(loss(0.1, "lower_80").alias("l"), loss(0.9, "upper_80").alias("u")).select(
        F.inline(F.array(F.struct(F.lit(0.1).alias("quantile"), F.col("l").alias("pinball")),
                         F.struct(F.lit(0.9).alias("quantile"), F.col("u").alias("pinball")))))
