"""Learned models as MLlib pipelines: fit, calibrate, store, score.

Every model is one ``PipelineModel`` (feature preparation, learner and, for
probabilities, an isotonic calibration stage), saved below the session's
checkpoint folder so that later batch or stream jobs load it and score any
table identically. Fitting is distributed by MLlib; only model parameters
(coefficients, thresholds, a handful of leaf quantiles) reach the driver.

Splits never depend on row position: time splits rank rows by (date, key)
with the ordered-prefix operator, random splits hash the key with a seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.sources.stored import load_models, save_finished, save_models
from marketloom.functions.columns import round_half_up, seeded_uniform, sigmoid
from marketloom.operators.prefix import ordered_prefix, union_all
from marketloom.operators.quantile_trees import tree_parts
from marketloom.plans import classify, pricing, returns, uplift

MODEL_SEED = 7
HOLDOUT_SHARE = 0.2


def positive_probability(col: str = "probability") -> Column:
    """Probability of class 1 from an MLlib probability vector (JVM-side)."""
    return vector_to_array(F.col(col))[1]


def clip01(col) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(1.0))


def holdout_flag(key: str, seed: str, share: float = HOLDOUT_SHARE) -> Column:
    """True for a seeded ``share`` of keys, independent of order and partitioning."""
    return seeded_uniform(key, f"holdout-{seed}") < share


def isotonic_stage(label: str = "label", score_vector: str = "probability",
                   output: str = "calibrated") -> IsotonicRegression:
    """Monotone map from the learner's class-1 probability to the observed rate."""
    return IsotonicRegression(featuresCol=score_vector, featureIndex=1, labelCol=label,
                              predictionCol=output, isotonic=True)


def fit_calibrated(pipeline: Pipeline, fit_rows: DataFrame, holdout_rows: DataFrame,
                   label: str = "label", score_vector: str = "probability",
                   output: str = "calibrated") -> PipelineModel:
    """Fit ``pipeline`` on ``fit_rows``, then an isotonic stage on its holdout scores."""
    fitted = pipeline.fit(fit_rows)
    iso = isotonic_stage(label, score_vector, output).fit(fitted.transform(holdout_rows))
    return PipelineModel(stages=list(fitted.stages) + [iso])


def save_model(model: PipelineModel, path: str) -> str:
    save_finished(model, path)
    return path


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of a score column (MLlib evaluator, distributed)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y",
                                         metricName="areaUnderROC").evaluate(rows)


def _store(spark: SparkSession, name: str, path: str | None) -> str:
    from marketloom.session import run_path
    return path or run_path(spark, f"model-{name}")


# ------------------------------------------------------------ return likelihood

ORDER_NUMERIC = ["item_price", "quantity", "account_age_days", "lifetime_return_rate", "total_orders"]
ORDER_CATEGORICAL = ["category", "channel"]
RISK_TIERS = ((0.10, "low"), (0.25, "medium"))


def order_model_rows(ords: DataFrame, cust: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Order feature rows (customer defaults filled) with a double label.

    ``snapshot`` is a stored customer_snapshot; by default it is built from ``ords``.
    """
    feats = returns.order_risk_frame(ords, cust, snapshot)
    return feats.select(
        "order_id", "order_date", *[F.col(c).cast("double").alias(c) for c in ORDER_NUMERIC],
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ORDER_CATEGORICAL],
        F.col("was_returned").cast("double").alias("label"))


def return_pipeline(numeric: list[str] = ORDER_NUMERIC) -> Pipeline:
    """Median-filled price, the other ``numeric`` columns and one-hot categories into boosted trees."""
    idx = [f"{c}_idx" for c in ORDER_CATEGORICAL]
    hot = [f"{c}_vec" for c in ORDER_CATEGORICAL]
    return Pipeline(stages=[
        Imputer(inputCols=["item_price"], outputCols=["item_price_filled"], strategy="median"),
        StringIndexer(inputCols=ORDER_CATEGORICAL, outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"),
        VectorAssembler(inputCols=["item_price_filled"] + [c for c in numeric if c != "item_price"] + hot,
                        outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.1,
                      subsamplingRate=0.8, seed=MODEL_SEED, predictionCol="class_prediction"),
    ])


def risk_tier(score: Column) -> Column:
    (low, low_name), (mid, mid_name) = RISK_TIERS
    return F.when(score < low, low_name).when(score < mid, mid_name).otherwise("high")


def score_orders(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(order_id, return_probability, risk_tier) from a stored return-likelihood model."""
    scored = model.transform(rows)
    p = clip01("calibrated")
    return scored.select("order_id", round_half_up(p, 4).alias("return_probability"),
                         risk_tier(p).alias("risk_tier"), p.alias("_p"), "label")


def train_return_likelihood(rows: DataFrame, numeric: list[str] = ORDER_NUMERIC) -> tuple[PipelineModel, DataFrame]:
    """Fit on the earliest 80% of orders by (order_date, order_id); returns (model, split rows)."""
    split = returns.time_rank_split(rows, "order_date", "order_id")
    train = split.where(F.col("part") == "train")
    hold = holdout_flag("order_id", "return-likelihood")
    model = fit_calibrated(return_pipeline(numeric), tree_parts(train.where(~hold)), train.where(hold))
    return model, split


def return_likelihood(spark: SparkSession, folder: str, model_path: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Train, store and apply the calibrated return-probability model to every distinct order."""
    from marketloom.session import run_path
    rows = order_model_rows(returns.stored_orders(spark, folder), returns.customers(spark, folder)).persist()
    model, _ = train_return_likelihood(rows)
    save_model(model, _store(spark, "return_likelihood", model_path))
    path = out_path or run_path(spark, "scored_orders")
    score_orders(model, rows).drop("_p", "label").write.mode("overwrite").parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)


# Customer history as known on the order's date: counts of strictly earlier days only.
PRIOR_NUMERIC = ["item_price", "quantity", "account_age_days", "prior_return_rate", "prior_orders"]


def prior_model_rows(ords: DataFrame, cust: DataFrame) -> DataFrame:
    """Order feature rows whose customer history holds only orders of earlier days.

    The lifetime rate in ``order_model_rows`` counts every order of the customer, the
    scored one and later ones included, so it carries the label it predicts. Here a
    customer's first day has ``prior_orders`` 0 and rate 0, which the trees can tell
    apart from a known clean history by the count. An order without customer or date has
    no history; an unknown customer's account age is 365.
    """
    prior = returns.point_in_time(ords)
    out = (ords.join(prior, "order_id", "left")
           .join(cust.select("customer_id", "account_age_days"), "customer_id", "left"))
    return out.select(
        "order_id", "order_date", F.col("item_price").cast("double").alias("item_price"),
        F.col("quantity").cast("double").alias("quantity"),
        F.coalesce(F.col("account_age_days"), F.lit(365)).cast("double").alias("account_age_days"),
        F.coalesce(F.col("prior_return_rate"), F.lit(0.0)).cast("double").alias("prior_return_rate"),
        F.coalesce(F.col("prior_orders"), F.lit(0)).cast("double").alias("prior_orders"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ORDER_CATEGORICAL],
        F.col("was_returned").cast("double").alias("label"))


def return_likelihood_point_in_time(spark: SparkSession, folder: str, model_path: str | None = None,
                                    out_path: str | None = None) -> DataFrame:
    """Calibrated return probability and tier per order from history known before its date.

    Trained like ``return_likelihood`` (earliest 80% of orders, isotonic calibration on a
    seeded part of them) but on ``prior_model_rows``, so the held-out score measures what
    the model would have known when the order was placed.
    """
    from marketloom.session import run_path
    rows = prior_model_rows(returns.stored_orders(spark, folder), returns.customers(spark, folder)).persist()
    model, _ = train_return_likelihood(rows, PRIOR_NUMERIC)
    save_model(model, _store(spark, "return_likelihood_point_in_time", model_path))
    path = out_path or run_path(spark, "scored_orders_point_in_time")
    score_orders(model, rows).drop("_p", "label").write.mode("overwrite").parquet(path)
    rows.unpersist()
    return spark.read.parquet(path)


# ----------------------------------------------------------------- fraud flags

FRAUD_WEIGHT = 10.0
FRAUD_COST_FP = 5.0
FRAUD_COST_FN = 50.0


def fraud_base_and_medians(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Unfilled fraud features of every return and the one-row table of their medians."""
    cust, rets, ords = returns.customers(spark, folder), returns.stored_returns(spark, folder), returns.stored_orders(spark, folder)
    graph = returns.graph_features(rets, returns.identity_counts(cust), returns.components_frame(cust))
    base = returns.stored_base(returns.fraud_base(rets, ords, cust, graph))
    return base, returns.feature_medians(base)


def fraud_rows(features_frame: DataFrame) -> DataFrame:
    """Median-filled fraud features as doubles with label and cost weight."""
    return features_frame.select(
        "return_id", "return_date", *[F.col(c).cast("double").alias(c) for c in returns.FRAUD_FEATURES],
        F.col("is_fraud").cast("double").alias("label"),
        F.when(F.col("is_fraud"), F.lit(FRAUD_WEIGHT)).otherwise(F.lit(1.0)).alias("weight"))


def fraud_pipeline() -> Pipeline:
    return Pipeline(stages=[
        Imputer(inputCols=returns.FRAUD_FEATURES, outputCols=[f"{c}_filled" for c in returns.FRAUD_FEATURES],
                strategy="median"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in returns.FRAUD_FEATURES], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol="features", weightCol="weight", regParam=0.001,
                           maxIter=200, predictionCol="class_prediction"),
    ])


def reason_columns(model: PipelineModel, features=tuple(returns.FRAUD_FEATURES)) -> list[Column]:
    """The two features pushing a row's log-odds up the most: reason_1, reason_2.

    Applied to the output of the model's transform, which holds the imputed
    ``<feature>_filled`` columns.

    The attribution is exact for the logistic stage: coefficient times the
    standardised value, (x - mean) / std, which is the feature's additive
    contribution to the log-odds relative to an average row.
    """
    scaler = next(s for s in model.stages if hasattr(s, "mean") and hasattr(s, "std"))
    lr = next(s for s in model.stages if hasattr(s, "coefficients"))
    mean, std, beta = scaler.mean.toArray(), scaler.std.toArray(), lr.coefficients.toArray()
    parts = []
    for j, name in enumerate(features):
        contrib = (F.lit(0.0) if std[j] == 0 else
                   F.lit(float(beta[j])) * (F.col(f"{name}_filled") - F.lit(float(mean[j]))) / F.lit(float(std[j])))
        parts.append(F.struct(F.coalesce(contrib, F.lit(0.0)).alias("c"), F.lit(-j).alias("o"),
                              F.lit(name).alias("name")))
    ranked = F.sort_array(F.array(*parts), asc=False)
    return [ranked[0]["name"].alias("reason_1"), ranked[1]["name"].alias("reason_2")]


def score_returns(model: PipelineModel, threshold: float, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    p = clip01("calibrated")
    return scored.select("return_id", round_half_up(p, 4).alias("fraud_probability"),
                         (p >= F.lit(threshold)).alias("is_flagged"), *reason_columns(model),
                         p.alias("_p"), "label")


def train_fraud(rows: DataFrame) -> tuple[PipelineModel, float, DataFrame]:
    """Fit on the earliest 80% of returns; threshold minimises 5·FP + 50·FN on the holdout."""
    split = returns.time_rank_split(rows, "return_date", "return_id")
    train = split.where(F.col("part") == "train")
    hold = holdout_flag("return_id", "fraud")
    model = fit_calibrated(fraud_pipeline(), train.where(~hold), train.where(hold))
    held = model.transform(train.where(hold)).select(
        F.col("return_id").alias("key"), clip01("calibrated").alias("score"), F.col("label").cast("int").alias("label"))
    best = classify.cost_threshold_frame(held, FRAUD_COST_FP, FRAUD_COST_FN).first()
    threshold = float(best["threshold"]) if best and best["threshold"] is not None else 0.5
    return model, threshold, split


def save_threshold(spark: SparkSession, threshold: float, path: str) -> None:
    spark.createDataFrame([(float(threshold),)], "threshold double").coalesce(1).write.mode(
        "overwrite").parquet(path)


def load_fraud_model(spark: SparkSession, path: str) -> tuple[PipelineModel, float]:
    model = PipelineModel.load(f"{path}/pipeline")
    threshold = spark.read.parquet(f"{path}/threshold").first()["threshold"]
    return model, float(threshold)


def stored_fraud(spark: SparkSession, folder: str, store: str) -> tuple[PipelineModel, float, DataFrame]:
    """Fit the fraud model and store it with its medians and threshold; also returns its cached rows with their part."""
    base, medians = fraud_base_and_medians(spark, folder)
    medians.write.mode("overwrite").parquet(f"{store}/medians")
    medians = spark.read.parquet(f"{store}/medians")
    model, threshold, split = train_fraud(fraud_rows(returns.fill_medians(base, medians)).persist())
    save_threshold(spark, threshold, f"{store}/threshold")
    save_model(model, f"{store}/pipeline")  # last: its marker stands for the whole store
    return model, threshold, split


def fraud_flags(spark: SparkSession, folder: str, model_path: str | None = None,
                out_path: str | None = None) -> DataFrame:
    """Train, store and apply the cost-weighted fraud model to every distinct return."""
    from marketloom.session import run_path
    model, threshold, rows = stored_fraud(spark, folder, _store(spark, "fraud_flags", model_path))
    path = out_path or run_path(spark, "flagged_returns")
    score_returns(model, threshold, rows).drop("_p", "label").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -------------------------------------------------------------- uplift learners

def experiment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Experiment rows with z-scored, clipped features and the seeded train/test tag."""
    df = uplift.trials(spark, folder)
    std = uplift.apply_standardize(df, uplift.feature_stats(df))
    return std.select("row_id", *uplift.FEATURES, F.col("treatment").cast("double").alias("treatment"),
                      F.col("conversion").cast("double").alias("label"), "segment",
                      uplift.split_column("row_id").alias("part"))


def logistic_model(features, label: str = "label", reg: float = 0.0) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(labelCol=label, featuresCol="features", regParam=reg, maxIter=200,
                           predictionCol="class_prediction"),
    ])


def logistic_expr(model: PipelineModel, inputs: dict[str, Column]) -> Column:
    """P(class 1) of a fitted assembler + logistic pipeline as one column expression.

    ``inputs`` maps each assembled feature name to the column to use for it,
    so counterfactual scores (treatment forced to 0 or 1) need no extra pass.
    """
    assembler, lr = model.stages[0], model.stages[-1]
    beta = lr.coefficients.toArray()
    logit = F.lit(float(lr.intercept))
    for j, name in enumerate(assembler.getInputCols()):
        logit = logit + F.lit(float(beta[j])) * inputs.get(name, F.col(name)).cast("double")
    return sigmoid(logit)


def s_design(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"{c}_x_treat": F.col(c) * F.col("treatment") for c in uplift.FEATURES})


S_FEATURES = uplift.FEATURES + ["treatment"] + [f"{c}_x_treat" for c in uplift.FEATURES]


def fit_propensity(train: DataFrame) -> dict[str, PipelineModel]:
    return {"propensity": logistic_model(uplift.FEATURES).fit(train)}


def fit_arms(train: DataFrame) -> dict[str, PipelineModel]:
    return {name: logistic_model(uplift.FEATURES).fit(train.where(F.col("treatment") == arm))
            for name, arm in (("control", 0), ("treated", 1))}


def fit_joint(train: DataFrame) -> dict[str, PipelineModel]:
    return {"joint": logistic_model(S_FEATURES).fit(s_design(train))}


def propensity(models: dict[str, PipelineModel]) -> Column:
    return clip01(logistic_expr(models["propensity"], {}))


def arm_rates(models: dict[str, PipelineModel]) -> tuple[Column, Column]:
    """Conversion probability without and with treatment, from one model per arm."""
    return clip01(logistic_expr(models["control"], {})), clip01(logistic_expr(models["treated"], {}))


def joint_effect(models: dict[str, PipelineModel]) -> Column:
    """Effect by the joint model: its score with treatment forced to 1 less that with 0."""
    def forced(t: float) -> Column:
        inputs = {"treatment": F.lit(t)}
        inputs.update({f"{c}_x_treat": F.col(c) * F.lit(t) for c in uplift.FEATURES})
        return logistic_expr(models["joint"], inputs)

    return forced(1.0) - forced(0.0)


def train_and_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("part") == "train"), rows.where(F.col("part") == "test")


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion probability of each test row from the features alone (treatment ignored)."""
    train, test = train_and_test(experiment_rows(spark, folder))
    return test.select("row_id", propensity(fit_propensity(train)).alias("p_convert"))


def t_learner(spark: SparkSession, folder: str) -> DataFrame:
    """One conversion model per arm; cate = mu1 - mu0 on the test rows."""
    train, test = train_and_test(experiment_rows(spark, folder))
    mu0, mu1 = arm_rates(fit_arms(train))
    return test.select("row_id", mu0.alias("mu0"), mu1.alias("mu1")).withColumn("cate", F.col("mu1") - F.col("mu0"))


def s_learner(spark: SparkSession, folder: str) -> DataFrame:
    """One model over features, treatment and interactions; scored with treatment forced to 1 and 0."""
    train, test = train_and_test(experiment_rows(spark, folder))
    return test.select("row_id", joint_effect(fit_joint(train)).alias("cate"))


TARGETING_MODELS = ("propensity", "t_learner", "s_learner")


def targeting_scores(models: dict[str, PipelineModel], rows: DataFrame) -> DataFrame:
    """``rows`` with one column per targeting model: whom each would treat first."""
    mu0, mu1 = arm_rates(models)
    return rows.withColumns({"propensity": propensity(models), "t_learner": mu1 - mu0, "s_learner": joint_effect(models)})


def uplift_model_comparison(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Judge the propensity, T- and S-learner models as targeting policies on the same held-out rows.

    All models are fitted on the training part, stored together below ``store`` and reloaded for scoring.
    One row per model and budget: uplift and incremental conversions among the rows targeted first, the
    model's Qini coefficient, and the average effect over all held-out rows, which a useful policy beats.
    """
    from marketloom.session import run_path
    store = store or run_path(spark, "uplift_models")
    train, test = train_and_test(experiment_rows(spark, folder))
    train = train.persist()
    save_models(spark, fit_propensity(train) | fit_arms(train) | fit_joint(train), f"{store}/models")
    train.unpersist()

    scored = targeting_scores(load_models(spark, f"{store}/models"), test).select(
        "row_id", "segment", "treatment", F.col("label").alias("conversion"), *TARGETING_MODELS)
    scored.write.mode("overwrite").parquet(f"{store}/scores")
    scored = spark.read.schema(scored.schema).parquet(f"{store}/scores")
    n = scored.count()
    arm = lambda treated: F.avg(F.when(F.col("treatment") == treated, F.col("conversion")))
    effect = scored.agg((arm(1) - arm(0)).alias("ate"))
    results = []
    for model in TARGETING_MODELS:
        ranking = uplift.ranked(scored, model)
        ranking.write.mode("overwrite").parquet(f"{store}/rankings/{model}")       # read several times below
        ranking = spark.read.schema(ranking.schema).parquet(f"{store}/rankings/{model}")
        qini = uplift.qini_coefficient(ranking).select(round_half_up("qini", 4).alias("qini"))
        results.append(uplift.budget_uplift(ranking, n).select(F.lit(model).alias("model"), "*").crossJoin(F.broadcast(qini)))
    out = union_all(results).crossJoin(F.broadcast(effect))
    out.write.mode("overwrite").parquet(f"{store}/comparison")
    return spark.read.schema(out.schema).parquet(f"{store}/comparison")


# -------------------------------------------------------------- conversion model

CONVERSION_FEATURES = (["cart_value", "time_on_checkout"] + [f"f{i}" for i in range(6)]
                       + ["n_items", "session_depth", "is_returning", "device_mobile", "shipping_price"])
FOLDS = 3
TRAIN_SHARE = 0.8


def conversion_inputs(sessions: DataFrame) -> DataFrame:
    """Session key, segment, cart value, the model's inputs as doubles (``x_``) and the label."""
    return sessions.select("session_id", "segment", "cart_value", *[F.col(c).cast("double").alias(f"x_{c}") for c in CONVERSION_FEATURES],
                           F.col("converted").cast("double").alias("label"))


def conversion_rows(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Sessions with double features, label, and an exact 80% seeded training part in 3 folds."""
    rows = conversion_inputs(pricing.sessions(spark, folder)).withColumn("_u", seeded_uniform("session_id", f"train-{seed}"))
    n = rows.count()
    ranked = ordered_prefix(rows, [("_u", True), ("session_id", True)])
    cut = int(TRAIN_SHARE * n)
    fold = F.floor(seeded_uniform("session_id", f"fold-{seed}") * FOLDS).cast("int")
    return ranked.select("*", F.when(F.col("rank") <= cut, "train").otherwise("test").alias("part"),
                         fold.alias("fold")).drop("rank", "_u")


def conversion_fold_pipeline(k: int) -> Pipeline:
    cols = [f"x_{c}" for c in CONVERSION_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=["x_time_on_checkout"], outputCols=[f"time_filled_{k}"], strategy="median"),
        VectorAssembler(inputCols=[c if c != "x_time_on_checkout" else f"time_filled_{k}" for c in cols],
                        outputCol=f"raw_{k}"),
        StandardScaler(inputCol=f"raw_{k}", outputCol=f"scaled_{k}", withMean=True, withStd=True),
        LogisticRegression(labelCol="label", featuresCol=f"scaled_{k}", maxIter=200, regParam=0.001,
                           probabilityCol=f"prob_{k}", rawPredictionCol=f"raw_pred_{k}",
                           predictionCol=f"class_{k}"),
    ])


def train_conversion(rows: DataFrame) -> list[PipelineModel]:
    """Three models: each fitted on two folds and calibrated on the third."""
    train = rows.where(F.col("part") == "train")
    models = []
    for k in range(FOLDS):
        models.append(fit_calibrated(conversion_fold_pipeline(k), train.where(F.col("fold") != k),
                                     train.where(F.col("fold") == k), score_vector=f"prob_{k}",
                                     output=f"cal_{k}"))
    return models


def score_conversion(models: list[PipelineModel], rows: DataFrame) -> DataFrame:
    """Averaged calibrated conversion probability ``p_convert``."""
    out = rows
    for m in models:
        out = m.transform(out)
    avg = sum((F.col(f"cal_{k}") for k in range(len(models))), F.lit(0.0)) / float(len(models))
    return out.withColumn("p_convert", clip01(avg))


def conversion_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Rescore each held-out checkout at every menu price with the learned conversion model."""
    rows = conversion_rows(spark, folder).persist()
    models = train_conversion(rows)
    store = _store(spark, "conversion_model", model_path)
    for k, m in enumerate(models):
        save_model(m, f"{store}/fold_{k}")
    menu = pricing.menu_frame(spark).select("option", F.col("price").alias("_menu_price"))
    test = rows.where(F.col("part") == "test").crossJoin(F.broadcast(menu)).withColumn(
        "x_shipping_price", F.col("_menu_price"))
    scored = score_conversion(models, test)
    return scored.select("session_id", "option", "p_convert",
                         pricing.expected_margin(F.col("p_convert"), F.col("cart_value"),
                                                 F.col("_menu_price")).alias("expected_margin"))


# ---------------------------------------------------------------- model storage

def _compare(first: DataFrame, second: DataFrame, key: str, value: str, label: str) -> DataFrame:
    a = first.select(key, F.col(value).alias("_a"), F.col(label).alias("_la"))
    b = second.select(key, F.col(value).alias("_b"), F.col(label).alias("_lb"))
    differs = (F.col("_a") != F.col("_b")) | (F.col("_la") != F.col("_lb")) | F.col("_b").isNull()
    return a.join(b, key, "left").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(differs).alias("n_different"),
        F.coalesce(F.max(F.abs(F.col("_a") - F.col("_b"))), F.lit(0.0)).alias("max_abs_diff"))


def model_roundtrip(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fit the return and fraud models, store them, reload them and rescore every row.

    One row per model: rows scored, rows whose reloaded score or label
    differs, and the largest score difference (both 0 when storage is exact).
    """
    from marketloom.session import run_path
    store = store or run_path(spark, "model_roundtrip")
    orders_rows = order_model_rows(returns.stored_orders(spark, folder), returns.customers(spark, folder)).persist()
    ret_model, _ = train_return_likelihood(orders_rows)
    save_model(ret_model, f"{store}/return_likelihood")
    reloaded = PipelineModel.load(f"{store}/return_likelihood")
    ret = _compare(score_orders(ret_model, orders_rows), score_orders(reloaded, orders_rows),
                   "order_id", "return_probability", "risk_tier")

    base, medians = fraud_base_and_medians(spark, folder)
    fraud_rows_df = fraud_rows(returns.fill_medians(base, medians)).persist()
    fr_model, threshold, _ = train_fraud(fraud_rows_df)
    save_model(fr_model, f"{store}/fraud/pipeline")
    save_threshold(spark, threshold, f"{store}/fraud/threshold")
    fr_loaded, th_loaded = load_fraud_model(spark, f"{store}/fraud")
    first = score_returns(fr_model, threshold, fraud_rows_df).withColumn(
        "_flags", F.concat_ws("|", F.col("is_flagged").cast("string"), "reason_1", "reason_2"))
    second = score_returns(fr_loaded, th_loaded, fraud_rows_df).withColumn(
        "_flags", F.concat_ws("|", F.col("is_flagged").cast("string"), "reason_1", "reason_2"))
    fraud = _compare(first, second, "return_id", "fraud_probability", "_flags")
    return ret.select(F.lit("return_likelihood").alias("model"), "*").unionByName(
        fraud.select(F.lit("fraud_flags").alias("model"), "*"))
