"""Uplift experiment analysis and model-free targeting evaluation.

Ranking a whole table by score is done with the ordered-prefix operator:
running treated/control conversion counts at every rank without a
single-partition window. Curves and budgets then look up a small set of
ranks (at most a few hundred) with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import round_half_up, seeded_uniform
from marketloom.operators.prefix import ordered_prefix, union_all
from marketloom.sources import tables
from marketloom.sources.delimited import read_delimited

FEATURES = [f"f{i}" for i in range(12)]
SPLIT_SEED = 42
BUDGETS = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50)


def trials(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_raw(spark, folder, "uplift_trials")


def ingest_experiment_file(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Load the experiment from (compressed) comma-separated text, key its rows and store them.

    The file has no row key, and equal lines are different users, so every line gets a unique
    ``row_key`` while it is read. Later jobs read the stored table, where the keys never change.
    """
    from marketloom.session import run_path
    outcome = ["treatment", "conversion", "visit", "exposure"]
    rows = read_delimited(spark, path, lambda name: "int" if name in outcome else "double" if name in FEATURES else "string",
                          FEATURES + outcome)
    keyed = rows.select(F.monotonically_increasing_id().alias("row_key"), *FEATURES, *outcome)
    out_path = out_path or run_path(spark, "experiment")
    keyed.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(keyed.schema).parquet(out_path)


def summary_frame(df: DataFrame) -> DataFrame:
    def stats(frame):
        return frame.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("visit").cast("double")).alias("visit_rate"),
                         F.avg(F.col("conversion").cast("double")).alias("conversion_rate"),
                         F.avg(F.col("treatment").cast("double")).alias("treatment_share"))

    arms = df.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("visit").cast("double")).alias("visit_rate"),
        F.avg(F.col("conversion").cast("double")).alias("conversion_rate"),
        F.avg(F.col("treatment").cast("double")).alias("treatment_share"))
    allrows = stats(df).select(F.lit(None).cast("int").alias("treatment"), "*")
    ate = df.agg((F.avg(F.when(F.col("treatment") == 1, F.col("conversion").cast("double")))
                  - F.avg(F.when(F.col("treatment") == 0, F.col("conversion").cast("double")))).alias("ate"))
    return arms.select(F.col("treatment").cast("int"), "n", "visit_rate", "conversion_rate", "treatment_share") \
        .unionByName(allrows).crossJoin(ate)


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary_frame(trials(spark, folder))


def segment_effects(spark: SparkSession, folder: str) -> DataFrame:
    df = trials(spark, folder)
    conv = F.col("conversion").cast("double")
    return df.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg(conv).alias("conversion_rate"),
        (F.avg(F.when(F.col("treatment") == 1, conv)) - F.avg(F.when(F.col("treatment") == 0, conv))).alias("effect"))


def feature_stats(df: DataFrame, cols=FEATURES) -> DataFrame:
    """One row of means and sample deviations (the stored scaling of a model)."""
    return df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols], *[F.stddev_samp(c).alias(f"_std_{c}") for c in cols])


def apply_standardize(df: DataFrame, stats: DataFrame, cols=FEATURES, clip: float = 5.0) -> DataFrame:
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        z = (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_std_{c}")
        clipped = F.least(F.greatest(z, F.lit(-clip)), F.lit(clip))
        keep = F.col(f"_std_{c}").isNull() | (F.col(f"_std_{c}") == 0)
        out = out.withColumn(c, F.when(keep, F.col(c).cast("double")).otherwise(
            F.when(F.col(c).isNotNull(), clipped)))
    return out.drop(*[f"_{k}_{c}" for k in ("mean", "std") for c in cols])


def standardize_clip(spark: SparkSession, folder: str) -> DataFrame:
    df = trials(spark, folder)
    return apply_standardize(df, feature_stats(df)).select("row_id", *FEATURES)


def split_column(key: str = "row_id", seed: int = SPLIT_SEED, test_frac: float = 0.2):
    return F.when(seeded_uniform(key, f"split-{seed}") < test_frac, "test").otherwise("train")


def split_random(spark: SparkSession, folder: str, seed: int = SPLIT_SEED, test_frac: float = 0.2) -> DataFrame:
    return trials(spark, folder).select("row_id", split_column("row_id", seed, test_frac).alias("part"))


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = "row_id") -> DataFrame:
    return df.where(seeded_uniform(key, f"sample-{seed}") < fraction)


def experiment_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42,
                      out_path: str | None = None) -> DataFrame:
    """Seeded sample stored as a table; membership depends only on (row_id, seed)."""
    from marketloom.session import run_path
    path = out_path or run_path(spark, f"experiment_sample_{seed}_{fraction}")
    sample_rows(trials(spark, folder), fraction, seed).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- targeting

SCORES = {
    "base": "f0 + 0.6 * f1 + 0.3 * f2",
    "uplift": "f4 + 0.7 * f5 - 0.5 * f0",
    "oracle": "CASE WHEN segment = 'persuadable' THEN 1.0 ELSE 0.0 END",
}


def ranked(df: DataFrame, score_sql: str) -> DataFrame:
    """Rank by score descending (row_id ascending on ties) with running arm counts."""
    base = df.select("row_id", "segment", F.expr(score_sql).cast("double").alias("score"),
                     F.col("treatment").cast("int").alias("t"), F.col("conversion").cast("int").alias("y"))
    return ordered_prefix(base, [("score", False), ("row_id", True)], {
        "yt": F.col("t") * F.col("y"), "yc": (1 - F.col("t")) * F.col("y"),
        "nt": F.col("t"), "nc": 1 - F.col("t")})


def _arm_totals(pref: DataFrame) -> DataFrame:
    return pref.agg(F.count(F.lit(1)).alias("n"), F.sum("t").cast("double").alias("arm_t"),
                    F.sum(1 - F.col("t")).cast("double").alias("arm_c"))


def _global_gain():
    return F.col("yt") - F.col("yc") * F.col("arm_t") / F.greatest(F.col("arm_c"), F.lit(1.0))


def qini_points(pref: DataFrame, bins: int = 100) -> DataFrame:
    """Curve points j = 0..bins: fraction j/bins, gain G(min(floor(f n) + 1, n)), baseline f G(n)."""
    spark = pref.sparkSession
    tot = _arm_totals(pref)
    grid = spark.createDataFrame([(j, j * (1.0 / bins)) for j in range(bins + 1)], "point int, fraction double")
    g = grid.crossJoin(tot).withColumn("rank", F.least(F.floor(F.col("fraction") * F.col("n")) + 1, F.col("n")))
    last = pref.join(F.broadcast(tot), F.col("rank") == F.col("n")).select(
        (F.col("yt") - F.col("yc") * F.col("arm_t") / F.greatest(F.col("arm_c"), F.lit(1.0))).alias("_gn"))
    out = _at_ranks(pref, g).crossJoin(last)
    gain = F.when(F.col("point") == 0, F.lit(0.0)).otherwise(_global_gain())
    return out.select("point", "fraction", gain.alias("gain"), (F.col("fraction") * F.col("_gn")).alias("baseline"))


def qini_curve(spark: SparkSession, folder: str) -> DataFrame:
    return qini_points(ranked(trials(spark, folder), SCORES["uplift"]))


def _trapezoid(points: DataFrame, x: str, y: str) -> DataFrame:
    """Trapezoid area over a small ordered point table (a few hundred rows at most)."""
    w = Window.orderBy(x)
    return points.select(((F.col(x) - F.lag(x).over(w)) * (F.col(y) + F.lag(y).over(w)) / 2.0).alias("_a")) \
        .agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("area"))


def qini_coefficient(pref: DataFrame) -> DataFrame:
    """One row: area between the gain curve of every rank and its diagonal."""
    tot = _arm_totals(pref)
    g = pref.crossJoin(F.broadcast(tot)).withColumn("G", _global_gain())
    agg = g.agg(F.sum("G").alias("_sum"), F.max(F.when(F.col("rank") == 1, F.col("G"))).alias("_g1"),
                F.max(F.when(F.col("rank") == F.col("n"), F.col("G"))).alias("_gn"), F.first("n").alias("_n"))
    n = F.col("_n").cast("double")
    return agg.select(((F.col("_sum") - (F.col("_g1") + F.col("_gn")) / 2.0) / n
                       - F.col("_gn") * (1.0 - 1.0 / (n * n)) / 2.0).alias("qini"))


def qini_metrics_frame(pref: DataFrame, local_bins: int = 60) -> DataFrame:
    tot = _arm_totals(pref)
    pts = qini_points(pref).withColumn("_d", F.col("gain") - F.col("baseline"))
    auuc = _trapezoid(pts, "fraction", "_d").select(F.col("area").alias("auuc"))
    spark = pref.sparkSession
    cuts = spark.createDataFrame([(j,) for j in range(local_bins + 1)], "j int").crossJoin(tot).select(
        F.floor(F.col("j") * F.col("n") / local_bins).cast("long").alias("rank"), "n").distinct()
    local = _at_ranks(pref, cuts)
    local = local.select(
        (F.col("rank") / F.col("n")).alias("x"),
        F.when(F.col("rank") == 0, F.lit(0.0)).otherwise(
            F.col("yt") - F.col("yc") * F.col("nt") / F.greatest(F.col("nc"), F.lit(1.0))).alias("g"))
    g_last = local.agg(F.max_by("g", "x").alias("_gl"))
    local = local.crossJoin(g_last).withColumn("_d", F.col("g") - F.col("_gl") * F.col("x"))
    ql = _trapezoid(local, "x", "_d").select(F.col("area").alias("qini_local"))
    return qini_coefficient(pref).crossJoin(auuc).crossJoin(ql)


def qini_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return qini_metrics_frame(ranked(trials(spark, folder), SCORES["uplift"]))


def _at_ranks(pref: DataFrame, cuts: DataFrame) -> DataFrame:
    """Running counts at a few ranks; the small cut table is the broadcast side.

    Every rank in 1..n exists in ``pref``; rank 0 (nobody targeted) has zero counts.
    """
    hits = pref.select("rank", "yt", "yc", "nt", "nc").join(F.broadcast(cuts.where(F.col("rank") >= 1)), "rank")
    zeros = cuts.where(F.col("rank") < 1).withColumns({c: F.lit(0.0) for c in ("yt", "yc", "nt", "nc")})
    return hits.unionByName(zeros)


def budget_uplift(pref: DataFrame, n: int, budgets=BUDGETS) -> DataFrame:
    """Uplift and incremental conversions among the first max(1, floor(n k)) of ``n`` ranked rows."""
    cuts = pref.sparkSession.createDataFrame([(float(k), max(1, int(n * k))) for k in budgets], "k double, rank long")
    rate = F.when((F.col("nt") > 0) & (F.col("nc") > 0),
                  F.col("yt") / F.col("nt") - F.col("yc") / F.col("nc")).otherwise(F.lit(0.0))
    return _at_ranks(pref, cuts).select("k", F.col("rank").alias("n_targeted"), round_half_up(rate, 6).alias("uplift_at_k"),
                                        round_half_up(rate * F.col("rank"), 1).alias("incremental"))


def targeting_frame(df: DataFrame, scores: dict[str, str] = SCORES, budgets=BUDGETS) -> DataFrame:
    n = df.count()
    return union_all([budget_uplift(ranked(df, sql), n, budgets).select(F.lit(model).alias("model"), "*")
                      for model, sql in scores.items()])


def targeting_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return targeting_frame(trials(spark, folder))


def budget_frame(df: DataFrame, scores: dict[str, str] = SCORES, pcts=range(5, 55, 5)) -> DataFrame:
    n = df.count()
    spark = df.sparkSession
    frames = []
    for model, sql in scores.items():
        pref = ranked(df, sql)
        cuts = spark.createDataFrame([(int(p), n * p // 100) for p in pcts], "pct int, rank long")
        at = _at_ranks(pref, cuts)
        gain = F.when(F.col("rank") == 0, F.lit(0.0)).otherwise(
            F.col("yt") - F.col("yc") * F.col("nt") / F.greatest(F.col("nc"), F.lit(1.0)))
        frames.append(at.select(F.lit(model).alias("model"), "pct", F.col("rank").alias("n_targeted"),
                                gain.alias("gain")))
    return union_all(frames)


def budget_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return budget_frame(trials(spark, folder))


def segment_mix_frame(df: DataFrame, scores: dict[str, str] = SCORES, top: float = 0.2) -> DataFrame:
    n = df.count()
    m = max(1, int(n * top))
    frames = []
    for model, sql in scores.items():
        pref = ranked(df, sql).where(F.col("rank") <= m)
        frames.append(pref.groupBy("segment").agg((F.count(F.lit(1)) / F.lit(float(m))).alias("share"))
                      .select(F.lit(model).alias("model"), "segment", "share"))
    return union_all(frames)


def targeted_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return segment_mix_frame(trials(spark, folder))
