"""Evaluation of scored rows, grouped by any key columns (run, model, split...).

Everything is computed from one histogram per group -- positives and
negatives per distinct score -- so one aggregation serves the ROC curve,
AUROC, average precision and sensitivity at a specificity, and one more
pass of conditional sums serves every threshold of a grid.  Running totals
over descending scores are computed inside score buckets with a small
per-bucket offset table, never as one unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.rules import risk_band, threshold_label
from wardwatch.spec import ICU, Panel

GROUPS = ["run_id", "model_name"]
SCORE_BUCKETS = 1024

# Blend weights of the three tree models; the sequence model is not blended.
ENSEMBLE_WEIGHTS = {"gbm_a": 0.4, "gbm_b": 0.4, "gbm_c": 0.2}
# Tie order when picking the best model of a run.
MODEL_ORDER = ["gbm_a", "gbm_b", "gbm_c", "seq_attn"]

# Threshold grids, as integer hundredths so that 0.5 is exactly 0.5.
F1_GRID = [k / 100 for k in range(10, 90, 5)]           # 0.10 .. 0.85, 16 values
FINE_GRID = [k / 100 for k in range(5, 90, 2)]          # 0.05 .. 0.89, 43 values


def row_labels(hours: DataFrame, panel: Panel = ICU) -> DataFrame:
    """Largest label per (entity, time) of the observation table."""
    return hours.groupBy(panel.entity, panel.time).agg(F.max(panel.label).cast("int").alias("label"))


def scored_rows(scores: DataFrame, hours: DataFrame, panel: Panel = ICU,
                score: str = "score") -> DataFrame:
    """Score rows with a present score, labelled from the observation table.

    Rows whose (entity, time) has no observation are dropped.
    """
    s = scores.where(F.col(score).isNotNull() & ~F.isnan(score))
    return s.join(row_labels(hours, panel), on=[panel.entity, panel.time], how="inner")


def _div0(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def confusion(scored: DataFrame, groups: list[str] = GROUPS, threshold: float = 0.5) -> DataFrame:
    pred = F.col("score") >= F.lit(threshold)
    y = F.col("label") == 1
    return scored.groupBy(*groups).agg(
        F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))


def rates(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Accuracy, precision, recall and F1 (0 on a zero denominator)."""
    p, r = _div0(tp, tp + fp), _div0(tp, tp + fn)
    return {"accuracy": _div0(tp + tn, tp + tn + fp + fn), "precision": p, "recall": r,
            "f1": _div0(2 * p * r, p + r)}


def clinical_rates(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Sensitivity, PPV, specificity, NPV with denominators floored at 1; F1 floored at 1e-6."""
    one = F.lit(1)
    sens = tp / F.greatest(tp + fn, one)
    ppv = tp / F.greatest(tp + fp, one)
    return {"sensitivity": sens, "ppv": ppv,
            "specificity": tn / F.greatest(tn + fp, one), "npv": tn / F.greatest(tn + fn, one),
            "f1": 2 * ppv * sens / F.greatest(ppv + sens, F.lit(1e-6))}


def histogram(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    return scored.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))


def score_curve(scored: DataFrame, groups: list[str] = GROUPS, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per distinct score: pos, neg, and tp, fp = positives, negatives scoring >= it; P, N."""
    hist = histogram(scored, groups)
    b = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(-1)), F.lit(buckets)).cast("long")
    hist = hist.withColumn("_b", b)
    run = Window.partitionBy(*groups, "_b").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    local = hist.withColumns({"_lp": F.sum("pos").over(run), "_ln": F.sum("neg").over(run)})
    per_b = hist.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offs = per_b.select(*groups, "_b",
                        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"),
                        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    curve = local.join(offs, on=[*groups, "_b"], how="inner")
    return curve.select(*groups, "score", "pos", "neg",
                        (F.col("_op") + F.col("_lp")).alias("tp"),
                        (F.col("_on") + F.col("_ln")).alias("fp"), "P", "N")


def roc_curve(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """One point per distinct score plus the origin (threshold +infinity)."""
    c = score_curve(scored, groups)
    pts = c.select(*groups, F.col("score").alias("threshold"),
                   F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
                   F.try_divide(F.col("tp"), F.col("P")).alias("tpr"))
    origin = scored.select(*groups).distinct().select(
        *groups, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def curve_metrics(scored: DataFrame, groups: list[str] = GROUPS,
                  targets: tuple[float, ...] = (0.95, 0.90), threshold: float | None = None) -> DataFrame:
    """AUROC (ties count half; 0.5 when a class is absent), average precision
    (step sum; 0 without positives) and best sensitivity at each specificity.

    With a ``threshold`` the confusion counts at it (tn, fp, fn, tp) come from
    the same pass over the scores.
    """
    c = score_curve(scored, groups)
    P, N = F.first("P"), F.first("N")
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    ap = F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp")))
    aggs = [P.alias("P"), N.alias("N"), area.alias("_area"), ap.alias("_ap")]
    for t in targets:
        ok = (F.lit(1.0) - F.try_divide(F.col("fp"), F.col("N"))) >= F.lit(t)
        aggs.append(F.max(F.when(ok, F.try_divide(F.col("tp"), F.col("P")))).alias(f"_s{int(round(t * 100))}"))
    counts = []
    if threshold is not None:
        pred = F.col("score") >= F.lit(threshold)
        counts = [F.sum(F.when(side, F.col(of)).otherwise(0)).alias(name) for name, of, side in (
            ("tn", "neg", ~pred), ("fp", "neg", pred), ("fn", "pos", ~pred), ("tp", "pos", pred))]
    m = c.groupBy(*groups).agg(*aggs, *counts)
    out = [*groups, *(["tn", "fp", "fn", "tp"] if counts else []),
           F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_area") / (F.col("P") * F.col("N")))
           .otherwise(F.lit(0.5)).alias("auroc"),
           F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).otherwise(F.lit(0.0)).alias("average_precision")]
    for t in targets:
        k = int(round(t * 100))
        out.append(F.coalesce(F.col(f"_s{k}"), F.lit(0.0)).alias(f"sens_at_spec_{k}"))
    return m.select(*out)


def auroc(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    return curve_metrics(scored, groups).select(*groups, "auroc")


def average_precision(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    return curve_metrics(scored, groups).select(*groups, "average_precision")


def sensitivity_at_specificity(scored: DataFrame, groups: list[str] = GROUPS,
                               targets: tuple[float, ...] = (0.95, 0.90)) -> DataFrame:
    m = curve_metrics(scored, groups, targets)
    rows = F.array(*[F.struct(F.lit(t).alias("target"),
                              F.col(f"sens_at_spec_{int(round(t * 100))}").alias("sensitivity"))
                     for t in targets])
    return m.select(*groups, F.explode(rows).alias("_t")).select(*groups, "_t.target", "_t.sensitivity")


def auroc_binned(scored: DataFrame, groups: list[str] = GROUPS, bins: int = 4096) -> DataFrame:
    """Approximate AUROC from a fixed equal-width histogram over [0, 1].

    One aggregation to at most ``bins + 2`` rows per group, then a running
    sum over those rows; scores in one bin count as ties.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(-1)), F.lit(bins)).cast("long")
    hist = scored.groupBy(*groups, b.alias("_b")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    run = Window.partitionBy(*groups).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = hist.withColumn("tp", F.sum("pos").over(run))
    m = c.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                               F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_a"))
    return m.select(*groups, F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P") * F.col("N")))
                    .otherwise(F.lit(0.5)).alias("auroc"))


def threshold_metrics(scored: DataFrame, groups: list[str] = GROUPS, threshold: float = 0.5) -> DataFrame:
    m = curve_metrics(scored, groups, threshold=threshold)
    r = rates(*[F.col(x) for x in ("tn", "fp", "fn", "tp")])
    return m.select(*groups, *[v.alias(k) for k, v in r.items()], "auroc", "average_precision")


def clinical_metrics(scored: DataFrame, groups: list[str] = GROUPS, threshold: float = 0.5) -> DataFrame:
    m = curve_metrics(scored, groups, threshold=threshold)
    r = clinical_rates(*[F.col(x) for x in ("tn", "fp", "fn", "tp")])
    return m.select(*groups, *[r[k].alias(k) for k in ("sensitivity", "ppv", "specificity", "npv", "f1")],
                    "auroc", "average_precision", "sens_at_spec_95", "sens_at_spec_90")


def evaluation_report(scored: DataFrame, groups: list[str] = GROUPS, threshold: float = 0.5) -> DataFrame:
    """One wide row per group with the threshold, clinical and ranking metrics."""
    m = curve_metrics(scored, groups, threshold=threshold)
    c = [F.col(x) for x in ("tn", "fp", "fn", "tp")]
    r, clinical = rates(*c), clinical_rates(*c)
    return m.select(
        *groups, *c, *[r[k].alias(k) for k in ("accuracy", "precision", "recall", "f1")], "auroc", "average_precision",
        *[clinical[k].alias(k) for k in ("sensitivity", "ppv", "specificity", "npv")], clinical["f1"].alias("clinical_f1"),
        "sens_at_spec_95", "sens_at_spec_90")


def utility_score(scored: DataFrame, groups: list[str] = GROUPS, threshold: float = 0.5) -> DataFrame:
    """(tp - 0.05 fp - 2 fn) / max(P, 1)."""
    cm = confusion(scored, groups, threshold)
    u = (F.col("tp") - 0.05 * F.col("fp") - 2.0 * F.col("fn")) / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))
    return cm.select(*groups, u.alias("utility"))


def onset_times(hours: DataFrame, panel: Panel = ICU) -> DataFrame:
    """First positive time per entity."""
    return hours.where(F.col(panel.label) == 1).groupBy(panel.entity).agg(
        F.min(panel.time).alias("onset"))


def timed_utility_score(scored: DataFrame, hours: DataFrame, groups: list[str] = GROUPS,
                        threshold: float = 0.5, panel: Panel = ICU) -> DataFrame:
    """Utility rewarding early detection; not normalised.

    A true positive at lead x = onset - time earns 1 for 0 <= x <= 12,
    max(0, 1 - (x - 12) / 12) above 12 and 0.5 when x is negative or
    unknown; a false positive costs 0.05 and a false negative 2.
    """
    s = scored.join(onset_times(hours, panel), on=panel.entity, how="left")
    x = (F.col("onset") - F.col(panel.time)).cast("double")
    reward = (F.when(x.isNull() | (x < 0), F.lit(0.5)).when(x <= 12, F.lit(1.0))
              .otherwise(F.greatest(F.lit(0.0), 1.0 - (x - 12.0) / 12.0)))
    pred = F.col("score") >= F.lit(threshold)
    y = F.col("label") == 1
    val = (F.when(y & pred, reward).when(~y & pred, F.lit(-0.05)).when(y & ~pred, F.lit(-2.0))
           .otherwise(F.lit(0.0)))
    return s.groupBy(*groups).agg(F.sum(val).alias("utility"))


def grid_counts(scored: DataFrame, grid: list[float], groups: list[str] = GROUPS) -> DataFrame:
    """tp, fp, fn, tn at every threshold of the grid, in one aggregation of the histogram."""
    hist = histogram(scored, groups)
    aggs = [F.sum("pos").alias("P"), F.sum("neg").alias("N")]
    for i, t in enumerate(grid):
        hit = F.col("score") >= F.lit(t)
        aggs += [F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias(f"fp{i}")]
    return hist.groupBy(*groups).agg(*aggs)


def _grid_points(grid: list[float]) -> Column:
    pts = []
    for i, t in enumerate(grid):
        tp, fp = F.col(f"tp{i}"), F.col(f"fp{i}")
        fn, tn = F.col("P") - tp, F.col("N") - fp
        r = rates(tn, fp, fn, tp)
        pts.append(F.struct(F.lit(t).alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                            fn.alias("fn"), tn.alias("tn"), *[v.alias(k) for k, v in r.items()]))
    return F.array(*pts)


def best_threshold(scored: DataFrame, groups: list[str] = GROUPS, grid: list[float] = F1_GRID,
                   metric: str = "f1") -> DataFrame:
    """Lowest grid threshold with the largest F1 (or recall); (0.5, 0) when all are 0."""
    g = grid_counts(scored, grid, groups).select(*groups, _grid_points(grid).alias("_pts"))
    best = F.array_max(F.transform("_pts", lambda p: F.struct(p[metric].alias("m"), (-p["threshold"]).alias("nt"))))
    g = g.withColumn("_best", best)
    return g.select(*groups,
                    F.when(F.col("_best.m") > 0, -F.col("_best.nt")).otherwise(F.lit(0.5)).alias("threshold"),
                    F.when(F.col("_best.m") > 0, F.col("_best.m")).otherwise(F.lit(0.0)).alias(metric))


def constrained_threshold(scored: DataFrame, groups: list[str] = GROUPS, grid: list[float] = FINE_GRID,
                          metric: str = "f1", min_recall: float = 0.3, fallback: float = 0.3) -> DataFrame:
    """Best threshold among those keeping recall >= min_recall, with its metrics.

    Lowest feasible threshold wins a tie; the fallback threshold is used when
    none is feasible.
    """
    g = grid_counts(scored, grid, groups)
    pts = _grid_points(grid)
    feas = F.filter(pts, lambda p: p["recall"] >= F.lit(min_recall))
    key = (lambda p: F.struct(p[metric].alias("m"), (-p["threshold"]).alias("nt"))) if metric == "f1" else \
        (lambda p: F.struct(F.lit(0.0).alias("m"), (-p["threshold"]).alias("nt")))
    best_key = F.array_max(F.transform(feas, key))
    chosen = F.coalesce(-best_key["nt"], F.lit(fallback))
    g = g.select(*groups, chosen.alias("threshold"))
    cm = confusion_at(scored, g, groups)
    r = rates(*[F.col(x) for x in ("tn", "fp", "fn", "tp")])
    return g.join(cm.select(*groups, *[v.alias(k) for k, v in r.items()]), on=groups, how="inner")


def confusion_at(scored: DataFrame, thresholds: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """Confusion counts at each group's own threshold (one row per group in ``thresholds``)."""
    keys = [g for g in groups if g in thresholds.columns]
    at = scored.join(thresholds.select(*keys, "threshold"), on=keys, how="inner")
    pred = F.col("score") >= F.col("threshold")
    y = F.col("label") == 1
    return at.groupBy(*groups).agg(F.count_if(~y & ~pred).alias("tn"), F.count_if(~y & pred).alias("fp"),
                                   F.count_if(y & ~pred).alias("fn"), F.count_if(y & pred).alias("tp"))


def class_report(scored: DataFrame, groups: list[str] = GROUPS, threshold: float = 0.5) -> DataFrame:
    cm = confusion(scored, groups, threshold)
    tn, fp, fn, tp = [F.col(x) for x in ("tn", "fp", "fn", "tp")]
    total = tn + fp + fn + tp
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1 = _div0(2 * p1 * r1, p1 + r1)
    f0 = _div0(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _div0(tp + tn, total)

    def entry(name, p, r, f, s):
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        entry("0", p0, r0, f0, s0), entry("1", p1, r1, f1, s1), entry("accuracy", acc, acc, acc, total),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        entry("weighted avg", _div0(p0 * s0 + p1 * s1, total), _div0(r0 * s0 + r1 * s1, total),
              _div0(f0 * s0 + f1 * s1, total), total))
    return cm.select(*groups, F.explode(rows).alias("_e")).select(*groups, "_e.*")


def weighted_ensemble(scores: DataFrame, weights: dict[str, float] = ENSEMBLE_WEIGHTS,
                      keys: list[str] | None = None, panel: Panel = ICU) -> DataFrame:
    """Per (run, entity, time): sum(w * score) / sum(w) over the weighted models present."""
    keys = keys or ["run_id", panel.entity, panel.time]
    w = F.lit(None).cast("double")
    for m, v in weights.items():
        w = F.when(F.col("model_name") == m, F.lit(float(v))).otherwise(w)
    s = scores.where(F.col("score").isNotNull() & ~F.isnan("score")).withColumn("_w", w).where(
        F.col("_w").isNotNull())
    return s.groupBy(*keys).agg((F.sum(F.col("_w") * F.col("score")) / F.sum("_w")).alias("score"),
                                F.count(F.lit(1)).cast("int").alias("models"))


def ensemble_scored(scores: DataFrame, hours: DataFrame, panel: Panel = ICU) -> DataFrame:
    """The blended scores as scored rows of a model named 'ensemble'."""
    blend = weighted_ensemble(scores, panel=panel).withColumn("model_name", F.lit("ensemble"))
    return scored_rows(blend, hours, panel)


def model_comparison(scored: DataFrame, groups: list[str] = GROUPS) -> DataFrame:
    """AUROC, average precision, and sensitivity, specificity, F1 at each group's F1-best threshold."""
    cur = curve_metrics(scored, groups).select(*groups, "auroc", "average_precision")
    bt = best_threshold(scored, groups).select(*groups, "threshold")
    cm = confusion_at(scored, bt, groups)
    tn, fp, fn, tp = [F.col(x) for x in ("tn", "fp", "fn", "tp")]
    r = rates(tn, fp, fn, tp)
    m = cm.select(*groups, r["recall"].alias("sensitivity"), _div0(tn, tn + fp).alias("specificity"),
                  r["f1"].alias("f1"))
    return cur.join(bt, on=groups).join(m, on=groups).select(
        *groups, "auroc", "average_precision", "threshold", "sensitivity", "specificity", "f1")


def best_model(scored: DataFrame, run: str = "run_id", model: str = "model_name",
               order: list[str] = MODEL_ORDER) -> DataFrame:
    """Per run, the model with the largest average precision; earlier in ``order`` wins a tie."""
    ap = average_precision(scored, [run, model])
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model))
    pos = F.when(pos == 0, F.lit(len(order) + 1)).otherwise(pos)
    w = Window.partitionBy(run).orderBy(F.col("average_precision").desc(), pos, F.col(model))
    return ap.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(run, model, "average_precision")


def best_iteration(scored: DataFrame, run: str = "run_id", model: str = "model_name") -> DataFrame:
    """Per model, the earliest run (ascending run id) with the best average precision."""
    cm = curve_metrics(scored, [run, model]).select(run, model, "auroc", "average_precision")
    w = Window.partitionBy(model).orderBy(F.col("average_precision").desc(), F.col(run))
    return cm.withColumns({"_r": F.row_number().over(w),
                           "runs": F.count(F.lit(1)).over(Window.partitionBy(model)).cast("int")}).where(
        "_r = 1").select(model, run, "auroc", "average_precision", "runs")


def quality_gate(ens_scored: DataFrame, target: float = 0.75, run: str = "run_id") -> DataFrame:
    """Per run: the blended AUROC, the target and whether it is reached."""
    a = curve_metrics(ens_scored, [run]).select(run, "auroc")
    return a.select(run, "auroc", F.lit(target).alias("target"), (F.col("auroc") >= target).alias("passed"))


def entity_accuracy(scores: DataFrame, hours: DataFrame, cutoff: float = 0.3, panel: Panel = ICU,
                    groups: list[str] = GROUPS) -> DataFrame:
    """Does each entity's latest score (>= cutoff) match whether it was ever positive?"""
    s = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    latest = s.groupBy(*groups, panel.entity).agg(F.max_by("score", panel.time).alias("latest"))
    actual = hours.groupBy(panel.entity).agg(F.max(panel.label).alias("actual"))
    j = latest.join(actual, on=panel.entity, how="inner")
    ok = (F.when(F.col("latest") >= cutoff, 1).otherwise(0) == F.col("actual"))
    return j.groupBy(*groups).agg(F.count(F.lit(1)).alias("patients"), F.count_if(ok).alias("correct")).select(
        *groups, "patients", "correct", (F.col("correct") / F.col("patients")).alias("accuracy"))


def risk_trajectory(scored: DataFrame, every: int = 5, cutoff: float = 0.3, panel: Panel = ICU,
                    groups: list[str] = GROUPS) -> DataFrame:
    """Per (run, model, entity), every ``every``-th scored hour, every positive hour and every
    hour scored at least ``cutoff``, with its 0-based position and risk band.

    The window is per scored stay (bounded by stay length), not per model.
    """
    w = Window.partitionBy(*groups, panel.entity).orderBy(panel.time)
    s = scored.withColumn("position", (F.row_number().over(w) - 1).cast("long"))
    keep = (F.pmod(F.col("position"), F.lit(every)) == 0) | (F.col("label") == 1) | (F.col("score") >= cutoff)
    return s.where(keep).select(*groups, panel.entity, panel.time, "position", "score",
                                risk_band(F.col("score")).alias("band"), "label")


def label_scores(scores: DataFrame, threshold: float = 0.5, key: str = "score_id") -> DataFrame:
    """Predicted label at the threshold for every present score."""
    s = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return s.select(key, F.col("score").alias("probability"),
                    threshold_label(F.col("score"), threshold).alias("predicted_label"),
                    F.lit(float(threshold)).alias("threshold_used"))


def band_scores(scores: DataFrame, key: str = "score_id") -> DataFrame:
    s = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return s.select(key, risk_band(F.col("score")).alias("band"))


def warning_lead_time(scores: DataFrame, hours: DataFrame, threshold: float = 0.5, panel: Panel = ICU,
                      groups: list[str] = GROUPS) -> DataFrame:
    """Per (run, model, entity) that became positive: hours between the first
    alert (first scored hour at or above the threshold) and the first positive
    hour; negative when the alert came late, NULL when no alert was raised."""
    s = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    alerts = s.groupBy(*groups, panel.entity).agg(
        F.min(F.when(F.col("score") >= F.lit(threshold), F.col(panel.time))).alias("first_alert"))
    onset = onset_times(hours, panel)
    out = alerts.join(onset, on=panel.entity, how="inner")
    return out.select(*groups, panel.entity, "first_alert", "onset",
                      (F.col("onset") - F.col("first_alert")).alias("lead_hours"))

