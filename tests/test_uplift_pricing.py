import pytest

from marketloom.plans import pricing, pricing_sql, sessions, sessions_sql, uplift, uplift_sql
from tests.compare import assert_same, duck

CASES = [
    (uplift.experiment_summary, uplift_sql.EXPERIMENT_SUMMARY_SQL),
    (uplift.segment_effects, uplift_sql.SEGMENT_EFFECTS_SQL),
    (uplift.standardize_clip, uplift_sql.STANDARDIZE_CLIP_SQL),
    (uplift.split_random, uplift_sql.SPLIT_RANDOM_SQL),
    (uplift.qini_curve, uplift_sql.QINI_CURVE_SQL),
    (uplift.qini_metrics, uplift_sql.QINI_METRICS_SQL),
    (uplift.targeting_comparison, uplift_sql.TARGETING_COMPARISON_SQL),
    (uplift.budget_allocation, uplift_sql.BUDGET_ALLOCATION_SQL),
    (uplift.targeted_segment_mix, uplift_sql.TARGETED_SEGMENT_MIX_SQL),
    (pricing.price_curves, pricing_sql.PRICE_CURVES_SQL),
    (pricing.shipping_recommendations, pricing_sql.SHIPPING_RECOMMENDATIONS_SQL),
    (pricing.pricing_comparison, pricing_sql.PRICING_COMPARISON_SQL),
    (pricing.pricing_lift, pricing_sql.PRICING_LIFT_SQL),
    (pricing.segment_option_mix, pricing_sql.SEGMENT_OPTION_MIX_SQL),
    (pricing.segment_price_curves, pricing_sql.SEGMENT_PRICE_CURVES_SQL),
    (pricing.observed_price_response, pricing_sql.OBSERVED_PRICE_RESPONSE_SQL),
    (pricing.segment_profile, pricing_sql.SEGMENT_PROFILE_SQL),
    (pricing.sample_per_group, pricing_sql.SAMPLE_PER_GROUP_SQL),
    (sessions.session_features, sessions_sql.SESSION_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, tol=1e-9)


def test_experiment_sample_matches_reference(spark, odd_dir, tmp_path):
    got = uplift.experiment_sample(spark, odd_dir, out_path=str(tmp_path / "s"))
    again = uplift.experiment_sample(spark, odd_dir, out_path=str(tmp_path / "s2"))
    assert sorted(r.row_id for r in got.collect()) == sorted(r.row_id for r in again.collect())
    assert_same(got, duck(odd_dir), uplift_sql.EXPERIMENT_SAMPLE_SQL, columns=["row_id", "treatment", "conversion",
                                                                            "segment"])


def test_qini_example(spark):
    df = spark.createDataFrame([(1, 4.0, 1, 1, "a"), (2, 3.0, 0, 0, "a"), (3, 2.0, 1, 0, "a"), (4, 1.0, 0, 1, "a")],
                               "row_id long, s double, treatment int, conversion int, segment string")
    r = uplift.qini_metrics_frame(uplift.ranked(df, "s")).collect()[0]
    assert abs(r.qini - 0.625) < 1e-12


def test_qini_curve_shape(spark):
    rows = [(i, float(i % 13), i % 2, (i // 3) % 2, "a") for i in range(100)]
    df = spark.createDataFrame(rows, "row_id long, s double, treatment int, conversion int, segment string")
    pts = uplift.qini_points(uplift.ranked(df, "s"), bins=50).orderBy("point").collect()
    assert len(pts) == 51 and pts[0].fraction == 0.0 and pts[0].gain == 0.0


def test_free_shipping_converts_better(spark, odd_dir):
    curves = pricing.curves_frame(pricing.sessions(spark, odd_dir))
    means = {r.option: r.p for r in curves.groupBy("option").agg({"p_convert": "avg"})
             .withColumnRenamed("avg(p_convert)", "p").collect()}
    assert means["Free Shipping"] > means["Express"]
    cmp = {r.policy: r.mean_expected_margin for r in pricing.comparison_frame(curves).collect()}
    assert cmp["optimized"] >= cmp["flat"]
