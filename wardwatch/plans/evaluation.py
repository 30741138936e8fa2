"""Evaluation jobs over the scores of past model runs, with reference SQL.

Scored rows are the runs' present scores labelled with the largest label
of the same patient-hour in the observation table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import calibrate, metrics
from wardwatch.session import cut_lineage
from wardwatch.sources import stores
from wardwatch.sources.tables import model_scores, observations, validation_scores
from wardwatch.spec import ICU

_SCORED = """
WITH lab AS (SELECT Patient_ID, ICULOS, max(SepsisLabel) AS label FROM icu_hours GROUP BY 1, 2),
scored AS (
  SELECT s.run_id, s.model_name, s.Patient_ID, s.ICULOS, s.score, l.label
  FROM model_scores s JOIN lab l USING (Patient_ID, ICULOS)
  WHERE s.score IS NOT NULL AND NOT isnan(s.score))
"""

_COUNTS = """
, cm AS (
  SELECT run_id, model_name,
    CAST(count_if(label = 0 AND score < 0.5) AS BIGINT) AS tn, CAST(count_if(label = 0 AND score >= 0.5) AS BIGINT) AS fp,
    CAST(count_if(label = 1 AND score < 0.5) AS BIGINT) AS fn, CAST(count_if(label = 1 AND score >= 0.5) AS BIGINT) AS tp
  FROM scored GROUP BY 1, 2)
"""

_CURVE = """
, hist AS (SELECT run_id, model_name, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
           FROM scored GROUP BY 1, 2, 3),
curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY run_id, model_name) AS P, sum(neg) OVER (PARTITION BY run_id, model_name) AS N
  FROM hist WINDOW w AS (PARTITION BY run_id, model_name ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cur AS (
  SELECT run_id, model_name,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) ELSE 0.5 END AS auroc,
    CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) ELSE 0.0 END AS average_precision,
    coalesce(max(CASE WHEN 1 - fp / N >= 0.95 THEN tp / P END), 0.0) AS sens_at_spec_95,
    coalesce(max(CASE WHEN 1 - fp / N >= 0.90 THEN tp / P END), 0.0) AS sens_at_spec_90
  FROM curve GROUP BY 1, 2)
"""


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scored_rows(model_scores(spark, folder), observations(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and model, the 2x2 counts at score >= 0.5."""
    return metrics.confusion(scored(spark, folder))


CONFUSION_MATRIX_SQL = _SCORED + _COUNTS + "SELECT * FROM cm"


def threshold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_metrics(scored(spark, folder))


def _d(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a})::DOUBLE / ({b}) END"


_P, _R = _d("tp", "tp + fp"), _d("tp", "tp + fn")
THRESHOLD_METRICS_SQL = _SCORED + _COUNTS + _CURVE + f"""
SELECT run_id, model_name, {_d('tp + tn', 'tp + tn + fp + fn')} AS accuracy, {_P} AS precision, {_R} AS recall,
  CASE WHEN {_P} + {_R} = 0 THEN 0.0 ELSE 2 * {_P} * {_R} / ({_P} + {_R}) END AS f1, auroc, average_precision
FROM cm JOIN cur USING (run_id, model_name)
"""


def clinical_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.clinical_metrics(scored(spark, folder))


_SENS, _PPV = "tp / greatest(tp + fn, 1)", "tp / greatest(tp + fp, 1)"
CLINICAL_METRICS_SQL = _SCORED + _COUNTS + _CURVE + f"""
SELECT run_id, model_name, {_SENS} AS sensitivity, {_PPV} AS ppv, tn / greatest(tn + fp, 1) AS specificity,
  tn / greatest(tn + fn, 1) AS npv, 2 * ({_PPV}) * ({_SENS}) / greatest(({_PPV}) + ({_SENS}), 1e-6) AS f1,
  auroc, average_precision, sens_at_spec_95, sens_at_spec_90
FROM cm JOIN cur USING (run_id, model_name)
"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, folder))


ROC_CURVE_SQL = _SCORED + _CURVE + """
SELECT run_id, model_name, score AS threshold, CASE WHEN N = 0 THEN NULL ELSE fp / N END AS fpr,
       CASE WHEN P = 0 THEN NULL ELSE tp / P END AS tpr FROM curve
UNION ALL
SELECT DISTINCT run_id, model_name, 'infinity'::DOUBLE, 0.0, 0.0 FROM scored
"""


def auroc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.auroc(scored(spark, folder))


AUROC_SQL = _SCORED + _CURVE + "SELECT run_id, model_name, auroc FROM cur"


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_precision(scored(spark, folder))


AVERAGE_PRECISION_SQL = _SCORED + _CURVE + "SELECT run_id, model_name, average_precision FROM cur"


def sensitivity_at_specificity(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sensitivity_at_specificity(scored(spark, folder))


SENSITIVITY_AT_SPECIFICITY_SQL = _SCORED + _CURVE + """
SELECT run_id, model_name, 0.95 AS target, sens_at_spec_95 AS sensitivity FROM cur
UNION ALL SELECT run_id, model_name, 0.90, sens_at_spec_90 FROM cur
"""


def auroc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate AUROC from a fixed 4,096-bin score histogram."""
    return metrics.auroc_binned(scored(spark, folder))


def utility_score(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.utility_score(scored(spark, folder))


UTILITY_SCORE_SQL = _SCORED + _COUNTS + """
SELECT run_id, model_name, (tp - 0.05 * fp - 2 * fn) / greatest(tp + fn, 1) AS utility FROM cm
"""


def timed_utility_score(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.timed_utility_score(scored(spark, folder), observations(spark, folder))


TIMED_UTILITY_SCORE_SQL = _SCORED + """
, onset AS (SELECT Patient_ID, min(ICULOS) AS onset FROM icu_hours WHERE SepsisLabel = 1 GROUP BY 1)
SELECT run_id, model_name, sum(CASE
   WHEN label = 1 AND score >= 0.5 THEN (CASE WHEN x IS NULL OR x < 0 THEN 0.5 WHEN x <= 12 THEN 1.0
                                              ELSE greatest(0.0, 1 - (x - 12) / 12.0) END)
   WHEN label = 0 AND score >= 0.5 THEN -0.05
   WHEN label = 1 AND score < 0.5 THEN -2.0 ELSE 0.0 END) AS utility
FROM (SELECT s.*, (o.onset - s.ICULOS)::DOUBLE AS x FROM scored s LEFT JOIN onset o USING (Patient_ID))
GROUP BY 1, 2
"""


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.best_threshold(scored(spark, folder))


def _grid_sql(lo: int, hi: int, step: int) -> str:
    return f"(SELECT k / 100.0 AS t FROM range({lo}, {hi}, {step}) r(k))"


BEST_THRESHOLD_SQL = _SCORED + f"""
, g AS (
  SELECT run_id, model_name, t, count_if(label = 1 AND score >= t) AS tp, count_if(label = 0 AND score >= t) AS fp,
         count_if(label = 1 AND score < t) AS fn
  FROM scored, {_grid_sql(10, 90, 5)} grid GROUP BY 1, 2, 3),
f AS (SELECT run_id, model_name, t,
        CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1 FROM g),
b AS (SELECT run_id, model_name, t, f1, row_number() OVER (PARTITION BY run_id, model_name ORDER BY f1 DESC, t) AS r
      FROM f)
SELECT run_id, model_name, CASE WHEN f1 > 0 THEN t ELSE 0.5 END AS threshold, CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM b WHERE r = 1
"""


def constrained_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.constrained_threshold(scored(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.class_report(scored(spark, folder))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.evaluation_report(scored(spark, folder))


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each model of each run, plus the blended ensemble, at its own F1-best threshold."""
    spark_scores, hours = model_scores(spark, folder), observations(spark, folder)
    rows = metrics.scored_rows(spark_scores, hours)
    ens = metrics.ensemble_scored(spark_scores, hours)
    cols = ["run_id", "model_name", "Patient_ID", "ICULOS", "score", "label"]
    return metrics.model_comparison(rows.select(*cols).unionByName(ens.select(*cols)))


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.best_model(scored(spark, folder))


def best_iteration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.best_iteration(scored(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, whether the blended ensemble reaches AUROC 0.75."""
    return metrics.quality_gate(metrics.ensemble_scored(model_scores(spark, folder), observations(spark, folder)))


def entity_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.entity_accuracy(model_scores(spark, folder), observations(spark, folder))


ENTITY_ACCURACY_SQL = """
WITH latest AS (
  SELECT run_id, model_name, Patient_ID, arg_max(score, ICULOS) AS latest
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2, 3),
actual AS (SELECT Patient_ID, max(SepsisLabel) AS actual FROM icu_hours GROUP BY 1)
SELECT run_id, model_name, CAST(count(*) AS BIGINT) AS patients,
       CAST(count_if(CAST(latest >= 0.3 AS INTEGER) = actual) AS BIGINT) AS correct,
       count_if(CAST(latest >= 0.3 AS INTEGER) = actual)::DOUBLE / count(*) AS accuracy
FROM latest JOIN actual USING (Patient_ID) GROUP BY 1, 2
"""


def risk_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.risk_trajectory(scored(spark, folder))


RISK_TRAJECTORY_SQL = _SCORED + """
SELECT run_id, model_name, Patient_ID, ICULOS, position, score,
  CASE WHEN score >= 0.5 THEN 'high' WHEN score >= 0.3 THEN 'moderate' ELSE 'low' END AS band, label
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model_name, Patient_ID ORDER BY ICULOS) - 1 AS position
      FROM scored)
WHERE position % 5 = 0 OR label = 1 OR score >= 0.3
"""


def weighted_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """The three tree models' scores blended per patient-hour (0.4, 0.4, 0.2)."""
    return metrics.weighted_ensemble(model_scores(spark, folder))


WEIGHTED_ENSEMBLE_SQL = """
SELECT run_id, Patient_ID, ICULOS, sum(w * score) / sum(w) AS score, CAST(count(*) AS INTEGER) AS models
FROM (SELECT *, CASE model_name WHEN 'gbm_a' THEN 0.4 WHEN 'gbm_b' THEN 0.4 WHEN 'gbm_c' THEN 0.2 END AS w
      FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score))
WHERE w IS NOT NULL GROUP BY 1, 2, 3
"""


def threshold_label(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return metrics.label_scores(model_scores(spark, folder), threshold)


THRESHOLD_LABEL_SQL = """
SELECT score_id, score AS probability, CAST(score >= 0.5 AS INTEGER) AS predicted_label, 0.5 AS threshold_used
FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)
"""


def risk_band(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.band_scores(model_scores(spark, folder))


RISK_BAND_SQL = """
SELECT score_id, CASE WHEN score >= 0.5 THEN 'high' WHEN score >= 0.3 THEN 'moderate' ELSE 'low' END AS band
FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)
"""


def warning_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of warning before sepsis onset per run, model and septic patient."""
    return metrics.warning_lead_time(model_scores(spark, folder), observations(spark, folder))


WARNING_LEAD_TIME_SQL = """
WITH alerts AS (
  SELECT run_id, model_name, Patient_ID, min(CASE WHEN score >= 0.5 THEN ICULOS END) AS first_alert
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2, 3),
onset AS (SELECT Patient_ID, min(ICULOS) AS onset FROM icu_hours WHERE SepsisLabel = 1 GROUP BY 1)
SELECT run_id, model_name, Patient_ID, first_alert, onset, onset - first_alert AS lead_hours
FROM alerts JOIN onset USING (Patient_ID)
"""


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, model and tenth of the score range: observed rate against mean score,
    before and after a logistic recalibration fitted on the validation scores."""
    hours = observations(spark, folder)
    fits = calibrate.fit_logistic(metrics.scored_rows(validation_scores(spark, folder), hours))
    return calibrate.calibration_table(metrics.scored_rows(model_scores(spark, folder), hours), fits).select(
        *metrics.GROUPS, "bin", "rows", "mean_score", "observed_rate", "mean_calibrated", "intercept", "slope")


def training_sizes(tests: DataFrame, hours: DataFrame) -> DataFrame:
    """Per run, rows and class imbalance of the patients it has no score of.

    Only the scored patients are counted per run; the rest follows from the
    table's totals.
    """
    label = F.col(ICU.label)
    per_patient = hours.groupBy(ICU.entity).agg(F.count(F.lit(1)).alias("rows"), F.count_if(label == 0).alias("negatives"),
                                                F.count_if(label == 1).alias("positives"))
    names = ("rows", "negatives", "positives")
    total = per_patient.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in names]).first()
    scored = tests.select("run_id", ICU.entity).distinct().join(per_patient, ICU.entity, "left")
    rest = scored.groupBy("run_id").agg(*[(F.lit(t) - F.coalesce(F.sum(c), F.lit(0))).alias(c) for c, t in zip(names, total)])
    return rest.select("run_id", F.col("rows").cast("double").alias("train_size"),
                       (F.col("negatives") / F.greatest(F.col("positives"), F.lit(1))).alias("class_imbalance"))


def run_record(validation: DataFrame, test: DataFrame, hours: DataFrame) -> DataFrame:
    """``run_id, metric, value``: training size and imbalance, each model's validation average
    precision, and the blend's validation and test metrics at its best validation threshold."""
    def blended(scores: DataFrame) -> DataFrame:
        blend = metrics.weighted_ensemble(scores).withColumn("score", F.round("score", 6))
        return metrics.scored_rows(blend, hours)

    def long(df: DataFrame, names: dict[str, str]) -> DataFrame:
        return df.select("run_id", *[F.col(c).alias(n) for c, n in names.items()]).unpivot(
            "run_id", list(names.values()), "metric", "value")

    run = ["run_id"]
    val, judged = cut_lineage(blended(validation)), cut_lineage(blended(test))
    models = metrics.average_precision(metrics.scored_rows(validation, hours))
    chosen = metrics.best_threshold(val, run)
    thresholds = judged.select("run_id").distinct().join(chosen, run, "left").fillna({"threshold": 0.5})
    counts = metrics.confusion_at(judged, thresholds, run)
    rates = metrics.rates(*[F.col(c) for c in ("tn", "fp", "fn", "tp")])
    at_best = counts.select("run_id", *[v.alias(k) for k, v in rates.items()])
    sizes = training_sizes(validation.select("run_id", ICU.entity).unionByName(test.select("run_id", ICU.entity)), hours)
    return (long(sizes, {"train_size": "train_size", "class_imbalance": "class_imbalance"})
            .unionByName(models.select("run_id", F.concat("model_name", F.lit("_val_auprc")).alias("metric"),
                                       F.col("average_precision").alias("value")))
            .unionByName(long(metrics.curve_metrics(val, run), {"average_precision": "ensemble_val_auprc",
                                                                "auroc": "ensemble_val_auroc"}))
            .unionByName(long(chosen, {"threshold": "best_threshold", "f1": "best_f1_val"}))
            .unionByName(long(metrics.curve_metrics(judged, run), {"average_precision": "test_auprc", "auroc": "test_auroc"}))
            .unionByName(long(at_best, {"f1": "test_f1", "recall": "test_recall", "precision": "test_precision"})))


def run_metrics_sink(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Record every run of the score tables in the table that all runs share; returns these runs' records."""
    record = cut_lineage(run_record(validation_scores(spark, folder), model_scores(spark, folder),
                                    observations(spark, folder)))
    stores.record_run(record, table or stores.run_records(spark))
    return record
