"""Store demand: wide daily sales to the long series table, and descriptive jobs on it.

The wide table (one row per series, one column per day) is deduplicated and
joined to its weekly prices *per series*, before it is exploded to one row per
series and day. The long table therefore never shuffles: it inherits the
hash partitioning of the series rows, and every per-series window reuses it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import safe_div
from marketloom.operators.prefix import exact_quantiles
from marketloom.sources import tables
from marketloom.sources.delimited import read_delimited

# Window partition key of a series, on which the wide rows are hash-partitioned.
SERIES = ["store_id", "item_id", "id"]
SERIES_PER_PART = 250       # each becomes a row per day
HIERARCHY = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
FIRST_DAY = dt.date(2023, 1, 1)


def series_window(order_desc: bool = False):
    order = F.col("date").desc() if order_desc else F.col("date")
    return Window.partitionBy(*SERIES).orderBy(order)


def _price_maps(prices: DataFrame) -> DataFrame:
    """One row per (store, item) with a week -> shelf price map."""
    return prices.groupBy("store_id", "item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "sell_price"))).alias("_prices"))


def wide_series(spark: SparkSession, folder: str, with_prices: bool = False) -> DataFrame:
    """Distinct series rows with their day cells packed in one array column ``_cells``.

    Packing first keeps the deduplication to one aggregate over a single array
    instead of one per day column. ``_day_nums`` gives each cell's day number.
    """
    prices = tables.read(spark, folder, "item_prices") if with_prices else None
    wide = tables.read_raw(spark, folder, "sales_wide")
    return pack_series(wide, prices, max(spark.sparkContext.defaultParallelism, -(-wide.count() // SERIES_PER_PART)))


def pack_series(wide: DataFrame, prices: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """``wide_series`` of the given sales table, with a price map column if ``prices`` are given.

    ``parts`` fixes the number of partitions. Packed series are small, so Spark would merge their partitions,
    and one task would then hold and sort all days of very many series.
    """
    days = tables.day_columns(wide)
    if not days:
        raise ValueError("sales table has no d_<k> columns")
    nums = [int(c[2:]) for c in days]
    cells = "array(" + ", ".join(f"CAST(`{c}` AS INT)" for c in days) + ") AS _cells"
    packed = wide.selectExpr(*HIERARCHY, cells)
    if prices is not None:
        packed = packed.join(_price_maps(prices), ["store_id", "item_id"], "left")
    extra = ["_prices"] if prices is not None else []
    if parts:
        packed = packed.repartition(parts, *SERIES)
    packed = packed.groupBy(*SERIES).agg(
        *[F.first(c).alias(c) for c in ["dept_id", "cat_id", "state_id", "_cells"] + extra])
    if nums == list(range(1, len(nums) + 1)):
        return packed.withColumn("_day_nums", F.lit(None).cast("array<int>"))
    return packed.withColumn("_day_nums", F.expr("array(" + ", ".join(map(str, nums)) + ")"))


def explode_days(wide: DataFrame, keep, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """One row per series and day cell: (d, day_num, date, sales), null cells kept."""
    out = wide.select(*keep, "_day_nums", F.posexplode("_cells").alias("_pos", "sales"))
    day_num = F.coalesce(F.element_at("_day_nums", F.col("_pos") + 1), F.col("_pos") + 1)
    out = out.withColumn("day_num", day_num.cast("int")).drop("_pos", "_day_nums")
    return (out.withColumn("d", F.concat(F.lit("d_"), F.col("day_num").cast("string")))
            .withColumn("date", F.date_add(F.lit(first_day), F.col("day_num") - 1)))


def long_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Long sales without calendar or price columns: hierarchy, d, day_num, date, sales."""
    wide = wide_series(spark, folder)
    return explode_days(wide, HIERARCHY)


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_raw(spark, folder, "trade_calendar")


def long_sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Long sales with calendar fields and the weekly shelf price (null before listing)."""
    return enrich_series(wide_series(spark, folder, with_prices=True), calendar(spark, folder))


def enrich_series(wide: DataFrame, cal: DataFrame) -> DataFrame:
    """``long_sales_enriched`` of packed series with their price maps."""
    long = explode_days(wide, HIERARCHY + ["_prices"])
    cal = cal.select(
        "d", "wm_yr_wk", "weekday", "event_name_1", "event_type_1", "snap_CA", "snap_TX", "snap_WI")
    long = long.join(cal, "d", "left")
    long = long.withColumn("sell_price", F.try_element_at("_prices", F.col("wm_yr_wk"))).drop("_prices")
    return long.select(*HIERARCHY, "d", "date", "sales", "wm_yr_wk", "weekday", "event_name_1",
                       "event_type_1", "snap_CA", "snap_TX", "snap_WI", "sell_price", "day_num")


INGEST_COLUMNS = HIERARCHY + ["d", "date", "sales", "wm_yr_wk", "weekday", "event_name_1",
                              "event_type_1", "snap_CA", "snap_TX", "snap_WI", "sell_price"]


def write_long_sales(long: DataFrame, path: str) -> None:
    """Write long sales partitioned by store, replacing the whole table.

    A rerun leaves neither duplicate rows nor stores that are no longer in the input.
    """
    (long.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("store_id").parquet(path))


def ingest_store_sales(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Validate wide sales, write the enriched long table by store and read it back."""
    return _store_long_sales(long_sales_enriched(spark, folder), out_path)


def _store_long_sales(long: DataFrame, out_path: str | None) -> DataFrame:
    from marketloom.session import run_path
    spark, long = long.sparkSession, long.select(*INGEST_COLUMNS)
    path = out_path or run_path(spark, "long_sales")
    write_long_sales(long, path)
    return spark.read.schema(long.schema).parquet(path).select(*INGEST_COLUMNS)


SALES_FILE_TYPES = {"date": "date", "wm_yr_wk": "int", "wday": "int", "month": "int", "year": "int",
                    "snap_CA": "int", "snap_TX": "int", "snap_WI": "int", "sell_price": "double"}


def _sales_file_type(name: str) -> str:
    return "int" if name.startswith("d_") and name[2:].isdigit() else SALES_FILE_TYPES.get(name, "string")


def ingest_sales_files(spark: SparkSession, folder: str, store_id: str | None = None, out_path: str | None = None) -> DataFrame:
    """``ingest_store_sales`` from ``sales_wide.csv``, ``trade_calendar.csv`` and ``item_prices.csv`` in ``folder``.

    The day columns are those that the header names ``d_<k>``. With ``store_id`` only that store is
    loaded. An empty sales field is a missing value, not zero.
    """
    wide, cal, prices = (
        read_delimited(spark, f"{folder}/{name}.csv", _sales_file_type, tables.REQUIRED[name])
        for name in ("sales_wide", "trade_calendar", "item_prices"))
    if store_id is not None:
        wide, prices = wide.where(F.col("store_id") == store_id), prices.where(F.col("store_id") == store_id)
    series = pack_series(wide, prices.dropDuplicates(tables.COPY_KEYS["item_prices"]))
    return _store_long_sales(enrich_series(series, cal), out_path)


def daily_totals(long: DataFrame) -> DataFrame:
    """(date, units): sum of non-null sales per day, 0 when all cells are null."""
    return long.groupBy("date").agg(F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("units"))


def sales_by_date(spark: SparkSession, folder: str) -> DataFrame:
    long = long_sales(spark, folder)
    total = daily_totals(long).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("cat_id"),
                                      "date", "units")
    per_cat = long.groupBy("cat_id", "date").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("units"))
    per_cat = per_cat.select(F.lit("cat_id").alias("level"), "cat_id", "date", "units")
    return total.unionByName(per_cat)


def first_series_ids(spark: SparkSession, folder: str, n: int = 10) -> list[str]:
    wide = tables.read_raw(spark, folder, "sales_wide").select("id").distinct()
    return [r[0] for r in wide.orderBy("id").limit(n).collect()]


def series_pivot(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Dates by series matrix for a bounded list of ids (the caller names them)."""
    ids = first_series_ids(spark, folder) if ids is None else list(ids)
    long = long_sales(spark, folder).where(F.col("id").isin(ids))
    dates = long.select("date").distinct()
    piv = long.groupBy("date").pivot("id", ids).agg(F.sum("sales"))
    out = dates.join(piv, "date", "left")
    return out.select("date", *[F.coalesce(F.col(f"`{i}`"), F.lit(0)).cast("long").alias(i) for i in ids])


def active_items(spark: SparkSession, folder: str, min_nonzero_days: int = 30) -> DataFrame:
    long = long_sales(spark, folder)
    counts = long.groupBy("id").agg(F.count_if(F.col("sales") > 0).alias("nonzero_days"))
    return counts.where(F.col("nonzero_days") >= min_nonzero_days)


def with_split(long: DataFrame, test_days: int = 28) -> DataFrame:
    """Tag rows 'train'/'test' by one boundary: max date - (test_days - 1)."""
    bound = long.agg(F.date_sub(F.max("date"), test_days - 1).alias("_boundary"))
    out = long.crossJoin(F.broadcast(bound))
    return out.withColumn("part", F.when(F.col("date") >= F.col("_boundary"), "test")
                          .otherwise("train")).drop("_boundary")


def split_by_days(spark: SparkSession, folder: str, test_days: int = 28) -> DataFrame:
    return with_split(long_sales(spark, folder), test_days).select("id", "date", "sales", "part")


def tail_rows(long: DataFrame, n: int) -> DataFrame:
    """The n latest rows of each series, in the order of ``series_window``, so rows with features are not sorted again."""
    place = F.row_number().over(series_window())
    size = F.count(F.lit(1)).over(series_window().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return long.withColumns({"_place": place, "_size": size}).where(F.col("_place") > F.col("_size") - n).drop("_place", "_size")


def history_tail(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    return tail_rows(long_sales(spark, folder), n).select("id", "date", "sales")


def future_days(long: DataFrame, calendar: DataFrame, horizon: int) -> DataFrame:
    """The ``horizon`` days after each series' last one: hierarchy, date, calendar fields and the last known price."""
    last = long.groupBy(*SERIES).agg(
        F.max("date").alias("_last"),
        F.max_by("sell_price", F.when(F.col("sell_price").isNotNull(), F.col("date"))).alias("sell_price"),
        *[F.first(c).alias(c) for c in ["dept_id", "cat_id", "state_id"]])
    frame = last.withColumn("date", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon)))).drop("_last")
    fields = [c for c in calendar.columns if c == "date" or c in long.columns]
    return frame.join(calendar.select(*fields), "date", "left").withColumn("sales", F.lit(None).cast("int"))


def future_frame(spark: SparkSession, folder: str, horizon: int = 28) -> DataFrame:
    """The next ``horizon`` days of every series with its last known price."""
    frame = future_days(long_sales_enriched(spark, folder), calendar(spark, folder), horizon)
    return frame.select("id", "item_id", "dept_id", "cat_id", "store_id", "state_id", "date", "wm_yr_wk", "sell_price", "sales")


def resolve_requests(requests: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Map (item_id, store_id) requests to series ids: exact id, else smallest id with that prefix.

    Prefix matching is an equi-join on every prefix of every series id, so it
    scales with the series table rather than requests x series.
    """
    req = requests.withColumn("_key", F.concat("item_id", F.lit("_"), "store_id"))
    ids = series_ids.select("id").distinct()
    exact = ids.select(F.col("id").alias("_exact"),
                       F.col("id").alias("_exact_id"))
    prefixes = ids.select("id", F.explode(F.sequence(F.lit(1), F.length("id"))).alias("_len"))
    prefixes = prefixes.select(F.expr("substring(id, 1, _len)").alias("_key"), "id")
    best_prefix = prefixes.groupBy("_key").agg(F.min("id").alias("_prefix_id"))
    out = req.join(exact, F.concat(req["_key"], F.lit("_evaluation")) == exact["_exact"], "left")
    out = out.join(best_prefix, "_key", "left")
    return out.withColumn("series_id", F.coalesce("_exact_id", "_prefix_id")).withColumn(
        "matched", F.when(F.col("_exact_id").isNotNull(), "exact")
        .when(F.col("_prefix_id").isNotNull(), "prefix").otherwise("none")
    ).drop("_key", "_exact", "_exact_id", "_prefix_id")


def resolve_series(spark: SparkSession, folder: str) -> DataFrame:
    req = tables.read(spark, folder, "stock_requests")
    ids = tables.read_raw(spark, folder, "sales_wide").select("id")
    return resolve_requests(req, ids).select("request_id", "series_id", "matched")


def policies_by_category(spark: SparkSession, folder: str) -> DataFrame:
    ids = tables.read_raw(spark, folder, "sales_wide").select("id").distinct()
    cat = F.nullif(F.regexp_extract("id", r"^[A-Z]+", 0), F.lit(""))
    return ids.groupBy(cat.alias("category")).agg(F.count("id").alias("n_series"))


def zero_share(sales_col: str = "sales"):
    return safe_div(F.count_if(F.col(sales_col) == 0).cast("double"), F.count(F.lit(1)).cast("double"))


def zero_rate(spark: SparkSession, folder: str) -> DataFrame:
    long = long_sales(spark, folder)
    overall = long.agg(F.count(F.lit(1)).alias("n_rows"), zero_share().alias("zero_rate")).select(
        F.lit(None).cast("string").alias("cat_id"), "n_rows", "zero_rate")
    per_cat = long.groupBy("cat_id").agg(F.count(F.lit(1)).alias("n_rows"), zero_share().alias("zero_rate"))
    return overall.unionByName(per_cat)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    long = long_sales(spark, folder)
    sales = long.agg(
        F.countDistinct("id").alias("n_series"), F.countDistinct("date").alias("n_days"),
        zero_share().alias("zero_rate"),
        F.percentile(F.when(F.col("sales") > 0, F.col("sales")), 0.5).alias("median_nonzero_sale"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    customers = tables.read_raw(spark, folder, "shop_customers").agg(
        F.countDistinct("customer_id").alias("n_customers"))
    orders = tables.read_raw(spark, folder, "order_lines").agg(F.countDistinct("order_id").alias("n_orders"))
    returns = tables.read(spark, folder, "return_requests").agg(
        F.count(F.lit(1)).alias("n_returns"), F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"))
    return sales.crossJoin(customers).crossJoin(orders).crossJoin(returns).select(
        "n_series", "n_days", "zero_rate", F.col("median_nonzero_sale").cast("double"), "first_date",
        "last_date", "n_customers", "n_orders", "n_returns", "fraud_rate")


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median daily total per weekday; the daily series has one row per calendar day."""
    totals = daily_totals(long_sales(spark, folder)).withColumn("weekday", F.date_format("date", "EEEE"))
    med = totals.groupBy("weekday").agg(F.median("units").cast("double").alias("median_units"))
    lift = med.agg(
        (F.avg(F.when(F.col("weekday").isin("Saturday", "Sunday"), F.col("median_units")))
         / F.avg(F.when(~F.col("weekday").isin("Saturday", "Sunday"), F.col("median_units"))) - 1.0
         ).alias("weekend_lift"))
    return med.crossJoin(lift)


def autocorrelation(spark: SparkSession, folder: str, lags=(7, 14, 28, 91, 182, 364)) -> DataFrame:
    totals = daily_totals(long_sales(spark, folder)).select("date", F.col("units").cast("double").alias("x"))
    lag_tab = totals.sparkSession.createDataFrame([(int(k),) for k in lags], "lag int")
    pairs = totals.crossJoin(F.broadcast(lag_tab)).withColumn("_prev", F.date_sub("date", F.col("lag")))
    prev = totals.select(F.col("date").alias("_prev"), F.col("x").alias("y"))
    pairs = pairs.join(prev, "_prev")
    corr = safe_div(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    stats = pairs.groupBy("lag").agg(corr.alias("autocorr"), F.stddev_samp("x").alias("_sx"),
                                     F.stddev_samp("y").alias("_sy"))
    stats = stats.withColumn("autocorr", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("autocorr")))
    return lag_tab.join(stats, "lag", "left").select("lag", "autocorr")


def centered_trend(spark: SparkSession, folder: str, before: int = 14, after: int = 13) -> DataFrame:
    """Centred mean of daily totals; the window runs over the (calendar-bounded) daily series."""
    totals = daily_totals(long_sales(spark, folder)).withColumn("_day", F.datediff("date", F.lit(FIRST_DAY)))
    w = Window.orderBy("_day").rangeBetween(-before, after)
    width = before + after + 1
    return totals.select("date", "units", F.when(F.count("units").over(w) == width,
                                                 F.avg("units").over(w)).alias("trend"))


def series_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("id").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("long").alias("units"),
        F.avg("sales").alias("mu"), zero_share().alias("zero_share"))


def notable_series(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    stats = series_stats(long_sales(spark, folder))
    top_volume = stats.orderBy(F.desc("units"), "id").limit(top).withColumn("kind", F.lit("top_volume"))
    intermittent = stats.orderBy(F.desc("zero_share"), "id").limit(top).withColumn(
        "kind", F.lit("most_intermittent"))
    fast = stats.where(F.col("mu") > 2).orderBy(F.desc("units"), "id").limit(1).withColumn("kind", F.lit("fast"))
    slow = stats.where(F.col("mu") < 0.5).orderBy(F.desc("units"), "id").limit(1).withColumn(
        "kind", F.lit("slow"))
    med = exact_quantiles(stats, ["mu"], [0.5]).select(F.col("mu")[0].alias("_med"))
    near = stats.crossJoin(med).withColumn("_dist", F.abs(F.col("mu") - F.col("_med")))
    median = near.where(F.col("mu").isNotNull()).orderBy("_dist", F.desc("units"), "id").limit(1).withColumn(
        "kind", F.lit("median")).drop("_med", "_dist")
    cols = ["kind", "id", "units", "mu"]
    return (top_volume.select(*cols).unionByName(intermittent.select(*cols)).unionByName(fast.select(*cols))
            .unionByName(slow.select(*cols)).unionByName(median.select(*cols)))
