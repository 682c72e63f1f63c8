"""Classifier evaluation as aggregates: confusion counts, per-class reports,
threshold search, average precision, top-k hits, per-segment metrics, and
class weights.

All metrics are computed from grouped counts (label x prediction, or label x
score bucket), so the work is one aggregate over the scored rows followed
by arithmetic over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def depth_scores(facts: DataFrame, cap: int = 20, cut: float = 0.5) -> DataFrame:
    """Simple session scores with the session label, from one aggregate over the facts.

    Label: 1 if any normalized current or next state is terminal. Score:
    min(max depth, cap) / cap, predicted 1 at ``cut`` or above.
    """
    from clickpulse.operators.features import normalized
    s = normalized(facts).groupBy("session_id").agg(
        F.max(F.col("is_terminal").cast("int")).alias("label"), F.max("page_depth").alias("_d"))
    s = s.withColumn("score", F.least(F.col("_d"), F.lit(cap)).cast("double") / F.lit(float(cap)))
    return s.withColumn("prediction", (F.col("score") >= cut).cast("int")).drop("_d")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Sessions per (label, prediction) and their share of the label's sessions."""
    c = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("sessions"))
    per_label = c.groupBy("label").agg(F.sum("sessions").alias("_t"))
    return (c.join(per_label, "label")
            .withColumn("row_share", F.col("sessions") / F.col("_t")).drop("_t")
            .select("label", "prediction", "sessions", "row_share"))


def _f1(p, r):
    return F.when((p + r) > 0, F.lit(2.0) * p * r / (p + r)).otherwise(F.lit(0.0))


def class_report(scored: DataFrame) -> DataFrame:
    """Per class support, precision, recall, F1, error rate; plus an ``overall`` row
    (precision = accuracy, recall = macro F1, f1 = weighted F1)."""
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    labels = counts.select(F.col("label").alias("c")).unionByName(
        counts.select(F.col("prediction").alias("c"))).distinct()
    support = counts.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("pred"))
    tp = counts.filter(F.col("label") == F.col("prediction")) \
        .select(F.col("label").alias("c"), F.col("n").alias("tp"))
    per = (labels.join(support, "c", "left").join(predicted, "c", "left").join(tp, "c", "left")
           .na.fill(0, ["support", "pred", "tp"]))
    prec = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.withColumn("precision", prec).withColumn("recall", rec) \
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    per = per.filter(F.col("support") > 0)
    rows = per.select(F.col("c").cast("string").alias("class"), F.col("support").cast("bigint"),
                      "precision", "recall", "f1", (F.lit(1.0) - F.col("recall")).alias("error_rate"))
    overall = per.agg(
        F.sum("support").cast("bigint").alias("support"),
        (F.sum("tp") / F.sum("support")).alias("precision"),
        F.avg("f1").alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1")) \
        .select(F.lit("overall").alias("class"), "support", "precision", "recall", "f1",
                (F.lit(1.0) - F.col("precision")).alias("error_rate"))
    return rows.unionByName(overall)


def macro_f1_from_counts(tp1, fp1, fn1, tn1):
    """Mean F1 of classes 1 and 0 from confusion counts (F1 0 when undefined)."""
    def f1(tp, fp, fn):
        return F.when(F.lit(2) * tp + fp + fn > 0,
                      F.lit(2.0) * tp / (F.lit(2) * tp + fp + fn)).otherwise(F.lit(0.0))
    return (f1(tp1, fp1, fn1) + f1(tn1, fn1, fp1)) / F.lit(2.0)


def tune_threshold(spark: SparkSession, scored: DataFrame, low: int = 20, high: int = 80) -> DataFrame:
    """Best cut t in {low/100, ..., high/100} (predict 1 when score >= t) by macro-F1,
    lowest t on ties.

    Scores are bucketed by the grid index they reach; suffix sums over the
    grid give each threshold's confusion counts without pairing rows with cuts.
    """
    steps = high - low
    idx = F.least(F.floor(F.col("score") * F.lit(100) + F.lit(1e-9)) - F.lit(low), F.lit(steps))
    b = scored.select(F.greatest(idx, F.lit(-1)).alias("b"), "label")
    per_b = b.groupBy("b").agg(F.count_if(F.col("label") == 1).alias("pos"),
                               F.count_if(F.col("label") != 1).alias("neg"))
    # Grid index -1 holds scores below the lowest cut; totals come from the grid rows.
    grid = spark.range(-1, steps + 1).select(F.col("id").cast("int").alias("i"))
    g = grid.join(per_b, grid["i"] == per_b["b"], "left").na.fill(0, ["pos", "neg"])
    suffix = Window.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding,
                                                          Window.unboundedFollowing)
    g = (g.withColumn("tp", F.sum("pos").over(suffix)).withColumn("fp", F.sum("neg").over(suffix))
         .withColumn("P", F.sum("pos").over(whole)).withColumn("N", F.sum("neg").over(whole))
         .filter(F.col("i") >= 0))
    g = g.withColumn("macro_f1", macro_f1_from_counts(
        F.col("tp"), F.col("fp"), F.col("P") - F.col("tp"), F.col("N") - F.col("fp")))
    best = g.orderBy(F.col("macro_f1").desc(), F.col("i").asc()).limit(1)
    return best.select((F.col("i") + F.lit(low)).cast("double") / F.lit(100.0),
                       "macro_f1").toDF("threshold", "macro_f1")


def average_precision(scored: DataFrame) -> DataFrame:
    """Step-wise area under the precision-recall curve over distinct scores (descending)."""
    per = scored.groupBy("score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                      F.count(F.lit(1)).alias("n"))
    run = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_pos = per.agg(F.sum("pos")).scalar()
    c = per.withColumn("tp", F.sum("pos").over(run)).withColumn("k", F.sum("n").over(run))
    contrib = (F.col("pos") / total_pos) * (F.col("tp") / F.col("k"))
    ap = c.agg(F.sum(contrib).alias("ap"))
    return ap.select(F.when(total_pos > 0, F.col("ap")).alias("average_precision"))


def class_weights(labels: DataFrame, cap: float = 1.5) -> DataFrame:
    """Per label: support, total / (classes x support), the capped weight, and
    negatives over positives (NULL unless both labels occur)."""
    s = labels.groupBy("label").agg(F.count(F.lit(1)).alias("support"))
    stats = s.agg(F.sum("support").alias("total"), F.count(F.lit(1)).alias("classes"),
                  F.sum(F.when(F.col("label") == 0, F.col("support"))).alias("neg"),
                  F.sum(F.when(F.col("label") == 1, F.col("support"))).alias("pos"))
    total, classes = stats.select("total").scalar(), stats.select("classes").scalar()
    neg, pos = stats.select("neg").scalar(), stats.select("pos").scalar()
    weight = total.cast("double") / (classes * F.col("support"))
    return s.select("label", "support", weight.alias("weight"),
                    F.least(weight, F.lit(cap)).alias("capped_weight"),
                    (neg.cast("double") / pos).alias("pos_ratio"))


def metrics_by_segment(truth: DataFrame, pred: DataFrame) -> DataFrame:
    """Accuracy and macro-F1 (4 places) per age band; F1 NULL with one true class."""
    age = F.col("age")
    band = (F.when(age.isNull(), "unknown").when(age < 25, "young").when(age < 50, "middle")
            .otherwise("old"))
    j = truth.join(pred, "session_id", "left").withColumn("prediction", F.coalesce("prediction", F.lit(0)))
    agg = j.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.countDistinct("label").alias("classes"))
    acc = (F.col("tp") + F.col("tn")) / F.col("sessions")
    mf1 = macro_f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return agg.select("age_band", "sessions", F.round(acc, 4).alias("accuracy"),
                      F.when(F.col("classes") > 1, F.round(mf1, 4)).alias("macro_f1"))


def topk_accuracy(transitions: DataFrame, k: int = 3) -> DataFrame:
    """Top-1 and top-k hit rates of "most frequent successor" candidates, per true
    next state and overall. ``transitions`` holds (current_state, next_state) rows."""
    t = transitions.filter(F.col("next_state") != "")
    counts = t.groupBy("current_state", "next_state").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("current_state").orderBy(F.col("n").desc(), F.col("next_state"))
    ranked = counts.withColumn("r", F.row_number().over(w))
    per_state = ranked.groupBy(F.col("next_state").alias("state")).agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("r") == 1, F.col("n")).otherwise(0)).alias("h1"),
        F.sum(F.when(F.col("r") <= k, F.col("n")).otherwise(0)).alias("hk"))
    overall = per_state.agg(F.lit("ALL").alias("state"), F.sum("rows").alias("rows"),
                            F.sum("h1").alias("h1"), F.sum("hk").alias("hk"))
    both = per_state.unionByName(overall)
    return both.select("state", F.col("rows").cast("bigint"),
                       (F.col("h1") / F.col("rows")).alias("top1"),
                       (F.col("hk") / F.col("rows")).alias(f"top{k}"))
