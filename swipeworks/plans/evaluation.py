"""Scoring of stored candidate-model outputs against held-out transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipeworks.operators import metrics as M
from swipeworks.operators.encoders import MeanImputer
from swipeworks.operators.ranks import materialize, rank_offsets
from swipeworks.operators.repair import REPAIR_KEYS, repair_predictions
from swipeworks.plans.common import test_rows, train_rows
from swipeworks.sources.transactions import read_table


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model outputs with exact copies removed."""
    return read_table(spark, data_dir, "model_scores").dropDuplicates(["model_name", "trans_num"])


def matched(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Score rows with a non-NULL ``column`` matched to distinct held-out rows."""
    scores = model_scores(spark, data_dir).where(F.col(column).isNotNull())
    test = test_rows(spark, data_dir).select("trans_num", "amt", "is_fraud")
    return scores.join(test, "trans_num")


def rmse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each regression model's raw predictions."""
    return M.rmse(matched(spark, data_dir, "amt_pred"), "amt", "amt_pred", ["model_name"])


def macro_f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro F1 of each classifier's hard labels."""
    return M.macro_f1(matched(spark, data_dir, "fraud_pred"), "is_fraud", "fraud_pred", ["model_name"])


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted fraud counts and percentages per classifier."""
    df = matched(spark, data_dir, "fraud_pred")
    agg = df.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_fraud") == 1).alias("actual_fraud"),
        F.count_if(F.col("fraud_pred") == 1).alias("predicted_fraud"))
    return agg.select("model_name", "n", "actual_fraud",
                      (F.lit(100.0) * F.col("actual_fraud") / F.col("n")).alias("actual_pct"),
                      "predicted_fraud",
                      (F.lit(100.0) * F.col("predicted_fraud") / F.col("n")).alias("predicted_pct"))


def leaderboard(scores: DataFrame, grid: DataFrame) -> DataFrame:
    """Rank models within task: RMSE ascending, macro F1 descending, ties by name."""
    s = scores.join(F.broadcast(grid.select("model_name", "task", "family")), "model_name", "left")
    order = F.when(F.col("metric") == "rmse", F.col("score")).otherwise(-F.col("score"))
    w = Window.partitionBy("task").orderBy(order.asc(), F.col("model_name").asc())
    return s.select("task", F.row_number().over(w).cast("int").alias("rank"), "model_name", "family",
                    "metric", "score")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored candidate models ranked within their task."""
    r = rmse_by_model(spark, data_dir).select("model_name", F.lit("rmse").alias("metric"),
                                              F.col("rmse").alias("score"))
    c = macro_f1_by_model(spark, data_dir).select("model_name", F.lit("macro_f1").alias("metric"),
                                                  F.col("macro_f1").alias("score"))
    return leaderboard(r.unionByName(c), read_table(spark, data_dir, "model_grid"))


def repair_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each regression model's stored amount predictions by group means."""
    grid = read_table(spark, data_dir, "model_grid").where(F.col("task") == "regression").select("model_name")
    scores = model_scores(spark, data_dir).join(F.broadcast(grid), "model_name")
    scores = scores.select("model_name", "trans_num", F.col("amt_pred").alias("pred"))
    train = train_rows(spark, data_dir)
    imputer = MeanImputer(["city_pop"]).fit(train)
    test = imputer.transform(test_rows(spark, data_dir)).select("trans_num", *REPAIR_KEYS)
    df = scores.join(test, "trans_num")
    out = repair_predictions(df, "pred", REPAIR_KEYS, by=["model_name"], out="amt")
    return out.select("model_name", "trans_num", "amt")


def repaired_rmse_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each regression model before and after repair, over the same rows."""
    scores = model_scores(spark, data_dir)
    models = scores.where(F.col("amt_pred").isNotNull()).select("model_name").distinct()
    train = train_rows(spark, data_dir)
    test = MeanImputer(["city_pop"]).fit(train).transform(test_rows(spark, data_dir))
    pairs = scores.join(models, "model_name").select("model_name", "trans_num", F.col("amt_pred").alias("pred")).join(
        test.select("trans_num", F.col("amt").alias("actual"), *REPAIR_KEYS), "trans_num")
    fixed = repair_predictions(pairs, "pred", REPAIR_KEYS, by=["model_name"], out="repaired")
    scored = F.col("pred").isNotNull()
    error = lambda c: F.sqrt(F.avg(F.when(scored, F.pow(F.col("actual") - F.col(c), F.lit(2.0)))))
    return fixed.groupBy("model_name").agg(
        F.count_if(scored).alias("n"), error("pred").alias("rmse_raw"), error("repaired").alias("rmse_repaired"),
        F.count_if(~scored | (F.col("pred") <= 0)).alias("repaired")).where("n > 0")


def amount_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's error and non-positive predictions per spending category."""
    scores = model_scores(spark, data_dir).where(F.col("amt_pred").isNotNull())
    pairs = scores.join(test_rows(spark, data_dir).select("trans_num", "amt", "category"), "trans_num")
    cells = pairs.groupBy("model_name", "category").agg(
        F.count("*").alias("n"), F.count_if(F.col("amt_pred") <= 0).alias("nonpositive"),
        F.sum(F.pow(F.col("amt") - F.col("amt_pred"), F.lit(2.0))).alias("error"))
    whole = F.sum("error").over(Window.partitionBy("model_name"))
    return cells.select("model_name", "category", "n", "nonpositive", F.sqrt(F.col("error") / F.col("n")).alias("rmse"),
                        F.try_divide("error", F.when(whole != 0, whole)).alias("error_share"))


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's stored predictions cover every held-out transaction exactly once."""
    scores = read_table(spark, data_dir, "model_scores").groupBy("model_name", "trans_num").agg(
        F.count("*").alias("rows"), F.count_if(F.col("amt_pred").isNotNull() | F.col("fraud_pred").isNotNull()).alias("filled"))
    test = read_table(spark, data_dir, "card_txn_test").select("trans_num", F.lit(True).alias("known")).distinct()
    models = scores.join(test, "trans_num", "left").groupBy("model_name").agg(
        F.sum("rows").alias("score_rows"), (F.sum("rows") - F.count("*")).alias("repeated"),
        F.count_if(F.col("known").isNull()).alias("unknown"), F.count("known").alias("found"),
        F.count_if(F.col("known") & (F.col("filled") == 0)).alias("empty"))
    out = models.withColumn("missing", F.lit(test.count()) - F.col("found"))
    complete = (F.col("repeated") + F.col("unknown") + F.col("missing") + F.col("empty")) == 0
    return out.select("model_name", "score_rows", "repeated", "unknown", "missing", "empty", complete.alias("complete"))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier's precision, recall and macro F1 with every stored fraud score as the cut-off.

    Running counts come from one row per distinct score, in value ranges, so
    a model with many scores is never sorted in one task.
    """
    counts = materialize(matched(spark, data_dir, "fraud_score").groupBy("model_name", F.col("fraud_score").alias("threshold")).agg(
        F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("fraud")))
    below = rank_offsets(counts, ["model_name"], "threshold").withColumnRenamed("before", "rows_below")
    below = rank_offsets(materialize(below), ["model_name"], "threshold", "fraud")
    # "before" now holds the fraud rows scored below the threshold: those it misses.
    whole = counts.groupBy("model_name").agg(F.sum("n").alias("rows"), F.sum("fraud").alias("positives"))
    cells = below.join(whole, "model_name").select(
        "model_name", "threshold", "positives", (F.col("positives") - F.col("before")).alias("tp"),
        (F.col("rows") - F.col("rows_below") - F.col("positives") + F.col("before")).alias("fp"),
        F.col("before").alias("fn"), (F.col("rows_below") - F.col("before")).alias("tn"))
    return cells.select("model_name", "threshold", "tp", "fp", (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                        F.try_divide("tp", "positives").alias("recall"), M.macro_f1_of_counts().alias("macro_f1"))


def calibrated(counts: DataFrame) -> DataFrame:
    """Add ``probability`` to ``model_name, fraud_score, n, frauds``: the closest one that never falls as the score rises.

    Rows must be distinct in ``model_name`` and ``fraud_score``.  Each model
    takes one fit, which pools neighbouring scores in value ranges first.
    """
    regression = IsotonicRegression(featuresCol="fraud_score", labelCol="share", weightCol="weight", predictionCol="probability")
    shares = counts.withColumns({"share": F.col("frauds") / F.col("n"), "weight": F.col("n").cast("double")})
    found = []
    for row in counts.select("model_name").distinct().orderBy("model_name").collect():
        own = shares.where(F.col("model_name") == row["model_name"])
        found.append(regression.fit(own).transform(own))
    table = reduce(DataFrame.union, found) if found else shares.withColumn("probability", F.col("share"))
    return table.select("model_name", "fraud_score", "n", "frauds", "probability")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud probability that each stored classifier's score stands for, so that models can be compared."""
    return calibrated(materialize(matched(spark, data_dir, "fraud_score").groupBy("model_name", "fraud_score").agg(
        F.count("*").alias("n"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))))


DISTINCT_TEST = "(SELECT DISTINCT * FROM card_txn_test)"
DISTINCT_SCORES = "(SELECT DISTINCT * FROM model_scores)"

# DuckDB statements giving the expected result of the jobs above.
RMSE_BY_MODEL_SQL = f"""
SELECT s.model_name, count(*) AS n, sqrt(avg(pow(t.amt - s.amt_pred, 2))) AS rmse
FROM {DISTINCT_SCORES} s JOIN {DISTINCT_TEST} t USING (trans_num)
WHERE s.amt_pred IS NOT NULL GROUP BY s.model_name
"""

MACRO_F1_BY_MODEL_SQL = f"""
WITH m AS (SELECT s.model_name, t.is_fraud AS y, s.fraud_pred AS p
           FROM {DISTINCT_SCORES} s JOIN {DISTINCT_TEST} t USING (trans_num) WHERE s.fraud_pred IS NOT NULL),
l AS (SELECT DISTINCT model_name, y AS l FROM m UNION SELECT DISTINCT model_name, p FROM m),
f AS (SELECT l.model_name, l.l,
        2.0 * count(*) FILTER (WHERE y = l.l AND p = l.l) /
        (2.0 * count(*) FILTER (WHERE y = l.l AND p = l.l) + count(*) FILTER (WHERE y <> l.l AND p = l.l)
         + count(*) FILTER (WHERE y = l.l AND p <> l.l)) AS f1
      FROM l JOIN m USING (model_name) GROUP BY l.model_name, l.l)
SELECT model_name, (SELECT count(*) FROM m WHERE m.model_name = f.model_name) AS n, avg(f1) AS macro_f1
FROM f GROUP BY model_name
"""

PREDICTED_VS_ACTUAL_SQL = f"""
SELECT s.model_name, count(*) AS n, count(*) FILTER (WHERE t.is_fraud = 1) AS actual_fraud,
       100.0 * count(*) FILTER (WHERE t.is_fraud = 1) / count(*) AS actual_pct,
       count(*) FILTER (WHERE s.fraud_pred = 1) AS predicted_fraud,
       100.0 * count(*) FILTER (WHERE s.fraud_pred = 1) / count(*) AS predicted_pct
FROM {DISTINCT_SCORES} s JOIN {DISTINCT_TEST} t USING (trans_num)
WHERE s.fraud_pred IS NOT NULL GROUP BY s.model_name
"""

MODEL_LEADERBOARD_SQL = f"""
WITH r AS ({RMSE_BY_MODEL_SQL}), f AS ({MACRO_F1_BY_MODEL_SQL}),
s AS (SELECT model_name, 'rmse' AS metric, rmse AS score FROM r
      UNION ALL SELECT model_name, 'macro_f1', macro_f1 FROM f),
j AS (SELECT s.*, g.task, g.family FROM s LEFT JOIN model_grid g USING (model_name))
SELECT task, CAST(row_number() OVER (PARTITION BY task ORDER BY CASE WHEN metric = 'rmse' THEN score ELSE -score END,
                                     model_name) AS INT) AS rank,
       model_name, family, metric, score
FROM j
"""

REPAIRED_MODELS_SQL = f"""
SELECT s.model_name, count(s.amt_pred) AS n, sqrt(avg(pow(t.amt - s.amt_pred, 2))) AS rmse_raw,
       count(*) FILTER (WHERE s.amt_pred IS NULL OR s.amt_pred <= 0) AS repaired
FROM {DISTINCT_SCORES} s JOIN {DISTINCT_TEST} t USING (trans_num)
GROUP BY s.model_name HAVING count(s.amt_pred) > 0
"""

AMOUNT_ERROR_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT s.model_name, t.category, count(*) AS n, count(*) FILTER (WHERE s.amt_pred <= 0) AS nonpositive,
                  sum(pow(t.amt - s.amt_pred, 2)) AS e
           FROM {DISTINCT_SCORES} s JOIN {DISTINCT_TEST} t USING (trans_num) WHERE s.amt_pred IS NOT NULL GROUP BY ALL)
SELECT model_name, category, n, nonpositive, sqrt(e / n) AS rmse,
       e / nullif(sum(e) OVER (PARTITION BY model_name), 0) AS error_share FROM c
"""

PREDICTION_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT trans_num FROM card_txn_test),
s AS (SELECT model_name, trans_num, count(*) AS c, count(amt_pred) + count(fraud_pred) AS f FROM model_scores GROUP BY ALL),
m AS (SELECT s.model_name, CAST(sum(c) AS BIGINT) AS score_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated,
             count(*) FILTER (WHERE t.trans_num IS NULL) AS unknown,
             (SELECT count(*) FROM t) - count(t.trans_num) AS missing,
             count(*) FILTER (WHERE t.trans_num IS NOT NULL AND f = 0) AS empty
      FROM s LEFT JOIN t USING (trans_num) GROUP BY s.model_name)
SELECT *, repeated = 0 AND unknown = 0 AND missing = 0 AND empty = 0 AS complete FROM m
"""

PRECISION_RECALL_CURVE_SQL = f"""
WITH c AS (SELECT s.model_name, s.fraud_score AS threshold, count(*) FILTER (WHERE t.is_fraud = 1) AS p,
                  count(*) FILTER (WHERE t.is_fraud = 0) AS n
           FROM {DISTINCT_SCORES} s JOIN {DISTINCT_TEST} t USING (trans_num) WHERE s.fraud_score IS NOT NULL GROUP BY ALL),
r AS (SELECT model_name, threshold, CAST(sum(p) OVER w AS BIGINT) AS tp, CAST(sum(n) OVER w AS BIGINT) AS fp,
             sum(p) OVER (PARTITION BY model_name) AS pos, sum(n) OVER (PARTITION BY model_name) AS neg
      FROM c WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC))
SELECT model_name, threshold, tp, fp, tp / (tp + fp) AS precision, tp / nullif(pos, 0) AS recall,
       CASE WHEN neg = 0 AND tp = pos THEN 2.0 * tp / (tp + fp + pos)
            ELSE (2.0 * tp / (tp + fp + pos) + 2.0 * (neg - fp) / (2 * neg - fp + pos - tp)) / 2 END AS macro_f1
FROM r
"""
