"""Global rank, running sums, ranks within groups and exact quantiles without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task, and one partitioned by a
few groups moves a whole group into one. Here the total order is cut into as many buckets as the session has
shuffle partitions, at boundaries drawn from a small sample. The boundaries are one array; each row finds
its bucket by bisection. Each bucket runs its own window, and per-bucket totals (one row per bucket) give
each bucket's offset. The result is exact whatever the boundaries: they only decide how evenly work
spreads. Order columns must be non-null and together unique, so ties are broken by a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLE_PER_BUCKET = 20


def _before(order, values: Column) -> Column:
    """Column: the row comes strictly before the key in struct ``values``."""
    result = F.lit(False)
    for name, asc in reversed(order):
        col, bound = F.col(f"`{name}`"), values[name]
        result = (col < bound if asc else col > bound) | ((col == bound) & result)
    return result


def bucket_of(order, bounds: Column, n_bounds: int) -> Column:
    """How many of the sorted ``bounds``, an array of structs named like ``order``, the row does not come before."""
    def halve(span: Column, _) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        below = F.struct(span["low"].alias("low"), middle.alias("high"))
        above = F.struct((middle + 1).alias("low"), span["high"].alias("high"))
        return F.when(span["low"] == span["high"], span).when(_before(order, F.get(bounds, middle)), below).otherwise(above)

    whole = F.struct(F.lit(0).alias("low"), F.lit(n_bounds).alias("high"))
    steps = F.sequence(F.lit(1), F.lit(max(1, n_bounds.bit_length())))
    return F.aggregate(steps, whole, halve, lambda span: span["low"])


def _sort_cols(order):
    return [F.col(f"`{c}`").asc() if asc else F.col(f"`{c}`").desc() for c, asc in order]


def assign_buckets(df: DataFrame, order, buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: contiguous ranges of the total order."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = df.select(*[F.col(f"`{c}`") for c, _ in order])
    # The rows with the smallest hashes are a sample of bounded size; every task keeps only its own smallest.
    sample = key.orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in key.columns])).limit(SAMPLE_PER_BUCKET * buckets).orderBy(*_sort_cols(order)).collect()
    bounds = [sample[i * len(sample) // buckets] for i in range(1, buckets)] if sample else []
    schema = T.StructType([T.StructField("_bounds", T.ArrayType(key.schema))])
    array = spark.createDataFrame([(bounds,)], schema)
    out = df.crossJoin(F.broadcast(array)).withColumn("_bucket", F.lit(0))
    # The search of ``bucket_of``, one column per halving: Spark compiles these, but not a lambda function.
    for step in (1 << power for power in reversed(range(len(bounds).bit_length()))):
        reached = F.col("_bucket") + step
        before = (reached > len(bounds)) | _before(order, F.get("_bounds", reached - 1))
        out = out.withColumn("_bucket", F.when(before, F.col("_bucket")).otherwise(reached))
    return out.drop("_bounds")


def ordered_prefix(df: DataFrame, order, sums: dict[str, Column] | None = None,
                   rank_col: str = "rank", buckets: int | None = None, rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based position in ``order``) and inclusive running sums.

    ``order`` is a list of (column, ascending) that is unique per row; ``sums``
    maps output names to numeric column expressions. ``rows_per_bucket`` sets the number of
    buckets by their usual size.
    """
    sums = sums or {}
    if rows_per_bucket:
        buckets = -(-df.count() // rows_per_bucket) or 1
    base = df
    for name, expr in sums.items():
        base = base.withColumn(f"_v_{name}", expr.cast("double"))
    base = assign_buckets(base, order, buckets)
    w = Window.partitionBy("_bucket").orderBy(*_sort_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = base.withColumn("_local_rank", F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*_sort_cols(order))))
    for name in sums:
        local = local.withColumn(f"_local_{name}", F.sum(f"_v_{name}").over(w))
    totals = base.groupBy("_bucket").agg(
        F.count(F.lit(1)).alias("_t_count"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    wt = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        F.coalesce(F.sum("_t_count").over(wt), F.lit(0)).alias("_o_count"),
        *[F.coalesce(F.sum(f"_t_{n}").over(wt), F.lit(0.0)).alias(f"_o_{n}") for n in sums])
    out = local.join(F.broadcast(offsets), "_bucket")
    out = out.withColumn(rank_col, (F.col("_local_rank") + F.col("_o_count")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.col(f"_o_{name}"))
    drop = ["_bucket", "_local_rank", "_o_count"] + [
        c for n in sums for c in (f"_v_{n}", f"_local_{n}", f"_o_{n}")]
    return out.drop(*drop)


def _counted(df: DataFrame, groups: list[str], order) -> DataFrame:
    """Distinct values of ``groups`` and ``order`` with the rows of the group before them (``_from``), up to them (``_to``) and in all (``_all``)."""
    names = [name for name, _ in order]
    counts = df.groupBy(*groups, *names).agg(F.count(F.lit(1)).alias("_n"))
    running = ordered_prefix(counts, [*((g, True) for g in groups), *order], {"_through": F.col("_n")}, rank_col="_place")
    totals = counts.groupBy(*groups).agg(F.sum("_n").alias("_all"))
    before = F.sum("_all").over(Window.orderBy(*groups).rowsBetween(Window.unboundedPreceding, -1))      # one row per group
    totals = totals.withColumn("_start", F.coalesce(before, F.lit(0)))
    joined = running.join(totals, groups) if groups else running.crossJoin(totals)
    to = F.col("_through") - F.col("_start")
    return joined.select(*groups, *names, (to - F.col("_n")).alias("_from"), to.alias("_to"), "_all")


def rank_in_groups(df: DataFrame, groups: list[str], order, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1-based rank in ``order`` within ``groups``, equal values sharing the first rank.

    A large group is ranked by many tasks. Groups are few and, like the order columns, not null.
    """
    ranks = _counted(df, groups, order).select(*groups, *[name for name, _ in order], (F.col("_from") + 1).cast("int").alias(rank_col))
    return df.join(ranks, [*groups, *[name for name, _ in order]])


def exact_quantiles(df: DataFrame, columns: list[str], quantiles: list[float], groups: list[str] | None = None) -> DataFrame:
    """One row per group with an array of exact ``quantiles`` for each of ``columns``, interpolated between neighbours.

    Nulls are left out; a column without values gives null. Values are counted and ordered by many tasks,
    so none holds all distinct values of a column. Groups are few and not null.
    """
    groups = groups or []
    stacked = df.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])).alias("_cell")).select(
        *groups, "_cell.*").where("_value is not null")
    counted = _counted(stacked, [*groups, "_column"], [("_value", True)])

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("_from") <= place) & (place < F.col("_to")), F.col("_value")))

    def one(quantile: float, low: Column, high: Column) -> Column:
        place = (F.col("_all") - 1) * F.lit(quantile)
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    ends = [at(edge((F.col("_all") - 1) * F.lit(q))).alias(f"_{name}{i}")
            for i, q in enumerate(quantiles) for name, edge in (("low", F.floor), ("high", F.ceil))]
    found = counted.groupBy(*groups, "_column", "_all").agg(*ends).select(*groups, "_column", F.array(
        *[one(q, F.col(f"_low{i}"), F.col(f"_high{i}")) for i, q in enumerate(quantiles)]).alias("_found"))
    return found.groupBy(*groups).agg(*[F.max(F.when(F.col("_column") == c, F.col("_found"))).alias(c) for c in columns])


def total_row(df: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """One-row totals (count and sums) used with ``ordered_prefix`` results."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  *[F.sum(expr.cast("double")).alias(name) for name, expr in sums.items()])


def union_all(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)
