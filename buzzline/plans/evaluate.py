"""Scoring the logged predictions of model runs.

Each job reads the score log (and the run table where it needs model names),
counts exact repeated rows once, drops rows without a real prediction, and
aggregates per run.  All measures are single aggregation passes with partial
aggregation, so a run that holds most of the log does not sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buzzline.functions.columns import bin_upvotes, uniform
from buzzline.operators import metrics
from buzzline.operators.lookup import broadcast_if_small
from buzzline.operators.models import coefficient_table
from buzzline.operators.ranking import top_k_per_group
from buzzline.plans.pipeline import FEATURES
from buzzline.sources import tables

FOREST_MODELS = ("forest", "forest_grid")
LINEAR_MODELS = ("elastic_net",)
LOCAL_MODELS = ("ols", "deep_forest", "forest_random_search")


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scored_rows(tables.score_log(spark, folder))


def _scored_for(spark: SparkSession, folder: str, models: tuple[str, ...]) -> DataFrame:
    runs = tables.model_runs(spark, folder).where(F.col("model").isin(*models)).select("run_id")
    return _scored(spark, folder).join(broadcast_if_small(runs), "run_id", "left_semi")


def accuracy_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Share of exactly correct predictions and the test error of every run."""
    return metrics.accuracy(_scored(spark, folder), "run_id")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per run, actual and predicted value, in long form; no zero counts."""
    return metrics.confusion(_scored(spark, folder), "run_id")


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per run and class (any label or predicted value)."""
    return metrics.class_scores(_scored(spark, folder), "run_id")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE, MAE, R² and explained variance (an average) of every run."""
    m = metrics.regression(_scored(spark, folder), "run_id")
    return m.select("run_id", "n", "mse", "rmse", "mae", "r2", "explained_variance")


def explained_variance_score(spark: SparkSession, folder: str) -> DataFrame:
    """1 − var(label − prediction) / var(label) per run (null for constant labels)."""
    m = metrics.regression(_scored(spark, folder), "run_id")
    return m.select("run_id", F.col("explained_variance_score").alias("score"))


def weighted_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision, recall, F1, F0.5 and false-positive rate per run."""
    return metrics.weighted(_scored(spark, folder), "run_id")


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct label values and distinct non-null prediction values of every run."""
    log = tables.score_log(spark, folder)
    labels = log.select("run_id", F.lit("label").alias("kind"), F.col("label").alias("value"))
    preds = log.where(F.col("prediction").isNotNull()).select(
        "run_id", F.lit("prediction").alias("kind"), F.col("prediction").alias("value"))
    return labels.unionByName(preds).distinct()


def forest_report(scored: DataFrame) -> dict[str, DataFrame]:
    """Accuracy, weighted class measures and RMSE per run, plus the confusion matrix
    and per-class scores behind them."""
    acc = metrics.accuracy(scored, "run_id")
    reg = metrics.regression(scored, "run_id").select("run_id", "rmse")
    wtd = metrics.weighted(scored, "run_id")
    summary = (acc.join(wtd, "run_id", "left").join(reg, "run_id")
               .select("run_id", "n", "accuracy", "test_error", "weighted_precision",
                       "weighted_recall", "weighted_f1", "weighted_f05", "weighted_fpr", "rmse"))
    return {"summary": summary,
            "confusion": metrics.confusion(scored, "run_id"),
            "classes": metrics.class_scores(scored, "run_id")}


def forest_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the forest runs' logged predictions (see :func:`forest_report`)."""
    return forest_report(_scored_for(spark, folder, FOREST_MODELS))["summary"]


def linear_report(scored: DataFrame, model: LinearRegressionModel | None = None,
                  names: Sequence[str] = FEATURES) -> dict[str, DataFrame]:
    """Exact-match accuracy and regression errors per run, and the coefficients of the
    fitted model if there is one at hand."""
    m = metrics.regression(scored, "run_id")
    report = {"summary": m.select("run_id", "n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("test_error"),
                                  "mse", "rmse", "r2", "mae", "explained_variance")}
    return report if model is None else {**report, "coefficients": coefficient_table(scored.sparkSession, model, names)}


def linear_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the penalised linear runs' logged predictions (see :func:`linear_report`)."""
    return linear_report(_scored_for(spark, folder, LINEAR_MODELS))["summary"]


def local_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, MAE, MSE, RMSE, R² and the explained-variance ratio of the runs that
    predict the upvote bin itself."""
    scored = _scored_for(spark, folder, LOCAL_MODELS)
    m = metrics.regression(scored, "run_id")
    return m.select("run_id", "n", "accuracy", "mae", "mse", "rmse", "r2", "explained_variance_score")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every run beside its model, accuracy, RMSE and wall-clock seconds."""
    runs = tables.model_runs(spark, folder)
    m = metrics.regression(_scored(spark, folder), "run_id").select(
        "run_id", F.col("n").alias("n_scored"), "accuracy", "rmse")
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (runs.join(m, "run_id", "left")
            .select("run_id", "model", "target_mode", "status",
                    F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "accuracy", "rmse",
                    seconds.alias("seconds")))


def fit_points(spark: SparkSession, folder: str, n: int = 200, seed: int = 42) -> DataFrame:
    """A repeatable, bounded set of (label, prediction) points per run for a scatter chart."""
    log = tables.score_log(spark, folder).dropDuplicates()
    order = [uniform(f"points:{seed}", "post_id"), F.col("post_id"), F.col("label"),
             F.col("prediction").asc_nulls_last()]
    ranked = top_k_per_group(log, "run_id", order, n, "rank")
    return ranked.select("run_id", F.col("rank").cast("int"), "post_id", "label", "prediction")


def latest_posts(dump: DataFrame) -> DataFrame:
    """The newest scrape of every id: greatest lastseents, ties to greater upvotes.

    A max over a struct aggregates partially, so a post scraped many times is
    reduced inside each task before the shuffle.
    """
    best = F.max(F.struct("lastseents", "upvotes")).alias("_best")
    return dump.groupBy("id").agg(best).select(
        "id", F.col("_best.lastseents").alias("lastseents"), F.col("_best.upvotes").alias("upvotes"))


def prediction_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged prediction beside the current upvotes and bin of its post."""
    log = tables.score_log(spark, folder)
    latest = latest_posts(tables.post_dump(spark, folder).select("id", "lastseents", "upvotes"))
    latest = latest.select(F.col("id").alias("post_id"), F.col("upvotes").alias("actual_upvotes"),
                           F.lit(True).alias("_found"))
    joined = log.join(latest, "post_id", "left")
    return joined.select("run_id", "post_id", "label", "prediction", "actual_upvotes",
                         F.when(F.col("_found"), bin_upvotes("actual_upvotes")).alias("actual_bin"))


SCORED_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM score_log)
WHERE prediction IS NOT NULL AND NOT isnan(prediction)
"""

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS test_error
FROM ({SCORED_SQL}) GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label, prediction, count(*) AS count FROM ({SCORED_SQL}) GROUP BY ALL
"""

CLASS_METRICS_SQL = f"""
WITH s AS ({SCORED_SQL}),
classes AS (SELECT run_id, label AS class FROM s UNION SELECT run_id, prediction FROM s),
t AS (
  SELECT c.run_id, c.class,
         (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.label = c.class AND s.prediction = c.class) AS tp,
         (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.prediction = c.class) AS predicted,
         (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.label = c.class) AS support
  FROM classes c
), pr AS (
  SELECT run_id, class,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM t
)
SELECT run_id, class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

REGRESSION_METRICS_SQL = f"""
WITH s AS ({SCORED_SQL}),
m AS (SELECT run_id, avg(label) AS my FROM s GROUP BY run_id)
SELECT s.run_id, count(*) AS n, avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
       avg(abs(prediction - label)) AS mae,
       CASE WHEN sum((label - my) ^ 2) = 0 THEN NULL
            ELSE 1 - sum((prediction - label) ^ 2) / sum((label - my) ^ 2) END AS r2,
       avg((prediction - my) ^ 2) AS explained_variance
FROM s JOIN m USING (run_id) GROUP BY s.run_id
"""

EXPLAINED_VARIANCE_SCORE_SQL = f"""
SELECT run_id,
       CASE WHEN var_pop(label) = 0 THEN NULL ELSE 1 - var_pop(label - prediction) / var_pop(label) END AS score
FROM ({SCORED_SQL}) GROUP BY run_id
"""

def _weighted_sql(scored_sql: str) -> str:
    return f"""
WITH s AS ({scored_sql}),
n AS (SELECT run_id, count(*) AS n FROM s GROUP BY run_id),
c AS (
  SELECT l.run_id, l.class, n.n,
         (SELECT count(*) FROM s WHERE s.run_id = l.run_id AND s.label = l.class) AS support,
         (SELECT count(*) FROM s WHERE s.run_id = l.run_id AND s.label = l.class AND s.prediction = l.class) AS tp,
         (SELECT count(*) FROM s WHERE s.run_id = l.run_id AND s.prediction = l.class AND s.label <> l.class) AS fp
  FROM (SELECT DISTINCT run_id, label AS class FROM s) l JOIN n USING (run_id)
), v AS (
  SELECT run_id, support / n AS w,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS r,
         CASE WHEN n - support = 0 THEN 0.0 ELSE fp / (n - support) END AS fpr
  FROM c
)
SELECT run_id, sum(w * p) AS weighted_precision, sum(w * r) AS weighted_recall,
       sum(w * CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END) AS weighted_f1,
       sum(w * CASE WHEN 0.25 * p + r = 0 THEN 0.0 ELSE 1.25 * p * r / (0.25 * p + r) END) AS weighted_f05,
       sum(w * fpr) AS weighted_fpr
FROM v GROUP BY run_id
"""


WEIGHTED_METRICS_SQL = _weighted_sql(SCORED_SQL)

DISTINCT_VALUES_SQL = """
SELECT DISTINCT run_id, 'label' AS kind, label AS value FROM score_log
UNION
SELECT DISTINCT run_id, 'prediction', prediction FROM score_log WHERE prediction IS NOT NULL
"""

MODEL_COMPARISON_SQL = f"""
WITH s AS ({SCORED_SQL}),
m AS (SELECT run_id, count(*) AS n_scored, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
             sqrt(avg((prediction - label) ^ 2)) AS rmse FROM s GROUP BY run_id)
SELECT r.run_id, r.model, r.target_mode, r.status, coalesce(m.n_scored, 0) AS n_scored, m.accuracy, m.rmse,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS seconds
FROM model_runs r LEFT JOIN m USING (run_id)
"""

FIT_POINTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM score_log),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY run_id
      ORDER BY CAST(('0x' || substr(md5('points:42:' || post_id), 1, 8)) AS UBIGINT) / 4294967296.0,
               post_id, label, prediction NULLS LAST) AS rank
  FROM s
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, post_id, label, prediction FROM r WHERE rank <= 200
"""

PREDICTION_COMPARISON_SQL = """
WITH latest AS (
  SELECT id, upvotes FROM (
    SELECT id, upvotes, row_number() OVER (PARTITION BY id ORDER BY lastseents DESC, upvotes DESC NULLS LAST) AS rn
    FROM post_dump) WHERE rn = 1
)
SELECT s.run_id, s.post_id, s.label, s.prediction, l.upvotes AS actual_upvotes,
       CASE WHEN l.id IS NULL THEN NULL WHEN l.upvotes IS NULL THEN 0 WHEN l.upvotes < 0 THEN NULL
            ELSE CAST(least(13, greatest(1, ceil(l.upvotes / 1000.0))) AS INTEGER) END AS actual_bin
FROM score_log s LEFT JOIN latest l ON s.post_id = l.id
"""


def _report_sql(models: tuple[str, ...], select: str) -> str:
    names = ", ".join(f"'{m}'" for m in models)
    return f"""
WITH s AS (SELECT * FROM ({SCORED_SQL}) WHERE run_id IN (SELECT run_id FROM model_runs WHERE model IN ({names}))),
m AS (SELECT run_id, avg(label) AS my FROM s GROUP BY run_id)
SELECT {select} FROM s JOIN m USING (run_id) GROUP BY s.run_id
"""


LINEAR_METRICS_REPORT_SQL = _report_sql(LINEAR_MODELS, """
  s.run_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  1 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS test_error,
  avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
  CASE WHEN sum((label - my) ^ 2) = 0 THEN NULL ELSE 1 - sum((prediction - label) ^ 2) / sum((label - my) ^ 2) END AS r2,
  avg(abs(prediction - label)) AS mae, avg((prediction - my) ^ 2) AS explained_variance""")

LOCAL_METRICS_REPORT_SQL = _report_sql(LOCAL_MODELS, """
  s.run_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(abs(prediction - label)) AS mae, avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
  CASE WHEN sum((label - my) ^ 2) = 0 THEN NULL ELSE 1 - sum((prediction - label) ^ 2) / sum((label - my) ^ 2) END AS r2,
  CASE WHEN var_pop(label) = 0 THEN NULL ELSE 1 - var_pop(label - prediction) / var_pop(label) END AS explained_variance_score""")

_FOREST_SCORED_SQL = f"""
SELECT * FROM ({SCORED_SQL})
WHERE run_id IN (SELECT run_id FROM model_runs WHERE model IN ({", ".join(f"'{m}'" for m in FOREST_MODELS)}))
"""

FOREST_METRICS_REPORT_SQL = f"""
WITH a AS (
  SELECT run_id, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
         sqrt(avg((prediction - label) ^ 2)) AS rmse
  FROM ({_FOREST_SCORED_SQL}) GROUP BY run_id
), w AS ({_weighted_sql(_FOREST_SCORED_SQL)})
SELECT a.run_id, a.n, a.accuracy, 1 - a.accuracy AS test_error, w.weighted_precision, w.weighted_recall,
       w.weighted_f1, w.weighted_f05, w.weighted_fpr, a.rmse
FROM a LEFT JOIN w USING (run_id)
"""
