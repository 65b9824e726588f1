"""Learned models: exact pieces on built rows, planted-signal quality on the tables."""

import os

import pytest
from pyspark.sql import functions as F

from marketloom.plans import models, uplift
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_logistic_expression_equals_pipeline_probability(spark):
    rows = [(float(i % 7), float((i * 3) % 5), float(i % 2)) for i in range(200)]
    rows.append((None, 1.0, 0.0))  # a missing feature gives a missing score
    df = spark.createDataFrame(rows, "a double, b double, label double")
    model = models.logistic_model(["a", "b"]).fit(df.dropna())
    scored = model.transform(df.dropna()).select(
        models.positive_probability().alias("p"), models.logistic_expr(model, {}).alias("q"))
    worst = scored.agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert worst < 1e-12
    missing = df.where(F.col("a").isNull()).select(models.logistic_expr(model, {}).alias("q")).first()["q"]
    assert missing is None


def test_counterfactual_inputs_replace_columns(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1.0), (2.0, 1.0, 0.0), (0.5, 1.0, 1.0), (0.0, 0.0, 0.0)] * 20,
                               "x double, treatment double, label double")
    model = models.logistic_model(["x", "treatment"]).fit(df)
    row = df.select(models.logistic_expr(model, {"treatment": F.lit(1.0)}).alias("one"),
                    models.logistic_expr(model, {"treatment": F.lit(0.0)}).alias("zero"), "x").first()
    direct = spark.createDataFrame([(row["x"], 1.0, 0.0), (row["x"], 0.0, 0.0)], "x double, treatment double, label double")
    probs = [r["p"] for r in model.transform(direct).select(models.positive_probability().alias("p")).collect()]
    assert abs(probs[0] - row["one"]) < 1e-12 and abs(probs[1] - row["zero"]) < 1e-12


def test_risk_tiers_use_unrounded_score(spark):
    df = spark.createDataFrame([(0.09999,), (0.1,), (0.24999,), (0.25,), (0.9,)], "s double")
    got = [r["t"] for r in df.select(models.risk_tier(F.col("s")).alias("t")).collect()]
    assert got == ["low", "medium", "medium", "high", "high"]


def test_prior_rows_never_see_same_day_or_later_labels(spark):
    # made-up orders: customer c1 orders on three days (two orders on day 2), c2 once, c3 unknown
    schema = ("order_id string, customer_id string, order_date date, item_price double, quantity int, "
              "category string, channel string, was_returned boolean")
    import datetime as dt
    d = [dt.date(2024, 1, k) for k in (1, 2, 3)]
    base = [("o1", "c1", d[0], 10.0, 1, "apparel", "web", True),
            ("o2", "c1", d[1], 20.0, 1, "apparel", "app", False),
            ("o3", "c1", d[1], None, 2, None, "web", True),
            ("o4", "c1", d[2], 5.0, 1, "toys", "web", False),
            ("o5", "c2", d[0], 7.0, 1, "toys", "app", True),
            ("o6", "c3", d[2], 9.0, 3, "toys", "web", False)]
    cust = spark.createDataFrame([("c1", 100), ("c2", 30)], "customer_id string, account_age_days int")

    def features(rows):
        got = models.prior_model_rows(spark.createDataFrame(rows, schema), cust).collect()
        return {r["order_id"]: (r["prior_orders"], r["prior_return_rate"], r["account_age_days"]) for r in got}

    feats = features(base)
    assert feats == {"o1": (0.0, 0.0, 100.0), "o2": (1.0, 1.0, 100.0), "o3": (1.0, 1.0, 100.0),
                     "o4": (3.0, 2 / 3, 100.0), "o5": (0.0, 0.0, 30.0), "o6": (0.0, 0.0, 365.0)}
    # flipping o3 (day 2) and o4 (day 3) leaves every row up to day 2 unchanged, o3 included;
    # only o4, a later order, sees o3's new label
    flipped = [r[:-1] + (not r[-1],) if r[0] in ("o3", "o4") else r for r in base]
    again = features(flipped)
    assert all(again[k] == feats[k] for k in ("o1", "o2", "o3", "o5", "o6"))
    assert again["o4"] == (3.0, 1 / 3, 100.0)


def _uplift_at(df, share=0.2):
    n = df.count()
    top = df.orderBy(F.desc("cate"), "row_id").limit(int(share * n))

    def effect(frame):
        r = frame.agg(F.avg(F.when(F.col("treatment") == 1, F.col("label"))),
                      F.avg(F.when(F.col("treatment") == 0, F.col("label")))).first()
        return r[0] - r[1]

    return effect(top), effect(df)


@pytest.mark.parametrize("learner", ["t_learner", "s_learner"])
def test_uplift_learners_find_planted_effect(spark, mid_dir, learner):
    rows = models.experiment_rows(spark, mid_dir)
    out = getattr(models, learner)(spark, mid_dir).join(rows, "row_id")
    assert out.count() == rows.where(F.col("part") == "test").count()
    top, overall = _uplift_at(out)
    assert top > overall


def test_s_learner_uses_interactions(spark, mid_dir):
    out = models.s_learner(spark, mid_dir)
    assert out.agg(F.countDistinct(F.round("cate", 9))).first()[0] > 1


def test_propensity_is_a_probability_per_test_row(spark, small_dir):
    out = models.propensity_scores(spark, small_dir)
    test_rows = uplift.split_random(spark, small_dir).where(F.col("part") == "test").count()
    assert out.count() == test_rows
    assert out.where((F.col("p_convert") < 0) | (F.col("p_convert") > 1)).count() == 0


def test_conversion_model_price_response(spark, mid_dir):
    out = models.conversion_model(spark, mid_dir).persist()
    rows = models.conversion_rows(spark, mid_dir)
    held = rows.where(F.col("part") == "test")
    assert out.count() == 4 * held.count()
    assert rows.where(F.col("part") == "train").count() == int(0.8 * rows.count())
    seg = out.join(held.select("session_id", "segment"), "session_id").where(F.col("segment") == "persuadable")
    free = seg.where(F.col("option") == "Free Shipping").agg(F.avg("p_convert")).first()[0]
    express = seg.where(F.col("option") == "Express").agg(F.avg("p_convert")).first()[0]
    assert free > express


def test_stored_models_score_identically(spark, small_dir):
    out = {r["model"]: r for r in models.model_roundtrip(spark, small_dir).collect()}
    assert set(out) == {"return_likelihood", "fraud_flags"}
    for r in out.values():
        assert r["n_rows"] > 0 and r["n_different"] == 0 and r["max_abs_diff"] == 0.0


def test_uplift_models_are_compared_on_the_same_rows(spark, small_dir, tmp_path):
    from marketloom.sources.stored import load_models
    store = str(tmp_path)
    got = {(r["model"], r["k"]): r for r in models.uplift_model_comparison(spark, small_dir, store).collect()}
    test = models.train_and_test(models.experiment_rows(spark, small_dir))[1]
    again = models.targeting_scores(load_models(spark, f"{store}/models"), test).toPandas().set_index("row_id").sort_index()
    kept = spark.read.parquet(f"{store}/scores").toPandas().set_index("row_id").sort_index()
    assert len(got) == 3 * 8 and (again[list(models.TARGETING_MODELS)] == kept[list(models.TARGETING_MODELS)]).all().all()
    n, treated = len(kept), kept.treatment == 1
    effect = kept.conversion[treated].mean() - kept.conversion[~treated].mean()
    for model in models.TARGETING_MODELS:
        order = kept.reset_index().sort_values([model, "row_id"], ascending=[False, True])
        t, y = order.treatment, order.conversion
        gain = ((t * y).cumsum() - ((1 - t) * y).cumsum() * t.sum() / max((1 - t).sum(), 1)).tolist()
        qini = (sum(gain) - (gain[0] + gain[-1]) / 2) / n - gain[-1] * (1 - 1 / n ** 2) / 2
        for k in (0.05, 0.2, 0.5):
            top = order.head(max(1, int(n * k)))
            a, b = top.conversion[top.treatment == 1], top.conversion[top.treatment == 0]
            rate = a.mean() - b.mean() if len(a) and len(b) else 0.0
            row = got[model, k]
            assert row["n_targeted"] == len(top) and abs(row["uplift_at_k"] - rate) < 1e-6
            assert abs(row["incremental"] - rate * len(top)) < 0.051 and abs(row["qini"] - qini) < 1e-4
            assert abs(row["ate"] - effect) < 1e-9
