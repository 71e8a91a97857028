"""Scoring predictions: classification metrics, confidence tiers, ROC areas and ensemble votes.

Inputs are DataFrames of per-row labels, predictions and class-score arrays; every metric is
one aggregation (or a running sum over distinct scores), never a collect of predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomframe.operators.ordering import running_sums
from loomframe.operators.relational import first_by


def argmax_first(arr: Column) -> Column:
    """0-based index of the largest element, ties to the smaller index."""
    return F.array_position(arr, F.array_max(arr)).cast("int") - 1


def classification_metrics(df: DataFrame, label: str, prediction: str, scores: str) -> DataFrame:
    """n, accuracy, error ratio and cross-entropy (-ln of the true class's normalised score); a row
    without a label or a prediction counts as a miss."""
    p_true = F.element_at(F.col(scores), F.col(label) + 1) / F.aggregate(F.col(scores), F.lit(0.0), lambda a, x: a + x)
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.coalesce(F.col(label) == F.col(prediction), F.lit(False)).cast("double")).alias("accuracy"),
                  F.avg(-F.log(p_true)).alias("cross_entropy")).select(
        "n", "accuracy", (1 - F.col("accuracy")).alias("error_ratio"), "cross_entropy")


def confident_predictions(df: DataFrame, key: str, scores: str, threshold: float,
                          high: float = 0.8, medium: float = 0.5) -> DataFrame:
    """Top class when its score reaches ``threshold`` (else NULL), with a high/medium/low tier."""
    top = F.array_max(scores)
    tier = F.when(top > high, "high").when(top > medium, "medium").otherwise("low")
    return df.select(key, F.when(top >= threshold, argmax_first(F.col(scores))).alias("prediction"),
                     top.alias("top_score"), tier.alias("tier"))


def roc_auc_one_vs_rest(df: DataFrame, label: str, scores: str, n_classes: int) -> DataFrame:
    """One-vs-rest ROC area per class: tied scores form one step, trapezoid rule.

    Rows are reduced to (class, distinct score, positives, negatives); running sums over the
    scores in descending order give the curve, and each step adds
    neg_i / N_neg * (tp_before + tp_i / 2) / N_pos.
    """
    long = df.select(F.col(label), F.posexplode(F.slice(scores, 1, n_classes)).alias("cls", "score"))
    pts = long.groupBy("cls", "score").agg(F.count_if(F.col(label) == F.col("cls")).alias("pos"),
                                           F.count_if(F.col(label) != F.col("cls")).alias("neg"))
    cum = running_sums(pts, ["cls"], [F.col("score").desc()], ["pos"])
    totals = pts.groupBy("cls").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    steps = cum.join(totals, "cls").select(
        "cls", "P", "N", (F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0)).alias("area"))
    out = steps.groupBy("cls", "P", "N").agg(F.sum("area").alias("a"))
    return (out.where((F.col("P") > 0) & (F.col("N") > 0))
            .select(F.col("cls").cast("int").alias("class"), F.col("P").cast("bigint").alias("positives"),
                    F.col("N").cast("bigint").alias("negatives"), (F.col("a") / (F.col("P") * F.col("N"))).alias("auc")))


def ensemble_vote(df: DataFrame, key: str, predictors: Sequence[str], weights: Sequence[float]) -> DataFrame:
    """Plain and weighted majority of several predictions per row, ties to the smaller class."""
    votes = df.select(key, F.inline(F.array(*[F.struct(F.col(p).alias("cls"), F.lit(float(w)).alias("w"))
                                              for p, w in zip(predictors, weights)])))
    tally = votes.groupBy(key, "cls").agg(F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"))
    return tally.groupBy(key).agg(first_by("cls", -F.col("n"), F.col("cls")).alias("plain"),
                                  first_by("cls", -F.col("w"), F.col("cls")).alias("weighted"))


def confusion_counts(df: DataFrame, actual: str, predicted: str, classes: Sequence) -> DataFrame:
    """All (actual, predicted) pairs of ``classes`` with counts (zeros included) and per-actual shares."""
    from pyspark.sql import Window
    spark = df.sparkSession
    labels = F.array(*[F.lit(c) for c in classes])
    grid = spark.range(1).select(F.explode(labels).alias(actual)).select(actual, F.explode(labels).alias(predicted))
    counts = df.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("count"))
    full = grid.join(counts, [actual, predicted], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    per = F.sum("count").over(Window.partitionBy(actual))
    return full.withColumn("share", F.when(per > 0, F.col("count") / per).otherwise(F.lit(0.0)))
