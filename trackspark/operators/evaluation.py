"""Splits and metrics for the segment classifiers.

Stratified splits and folds need positions within each label. Labels are few
and can be very unequal, so positions come from the range-partitioned
running totals of :mod:`trackspark.operators.ranking`, never from a window
holding a whole label in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackspark.operators.ranking import rank_within_groups


def test_quotas(sizes: dict[int, int], test: float) -> dict[int, int]:
    """Test rows per label: ceil(test * n) in total, each within 1 of test * n_label.

    Largest remainders get the leftover rows; a label with a single row stays
    in train.
    """
    total = sum(sizes.values())
    want = math.ceil(test * total - 1e-9)
    base = {lab: math.floor(test * n) for lab, n in sizes.items()}
    left = want - sum(base.values())
    order = sorted(
        (lab for lab, n in sizes.items() if n > 1),
        key=lambda lab: (-(test * sizes[lab] - base[lab]), lab),
    )
    for lab in order[: max(left, 0)]:
        base[lab] += 1
    return base


def stratified_split(
    df: DataFrame, label: str, test: float = 0.2, seed: int = 42, id_col: str = "row_id"
) -> DataFrame:
    """Adds ``split`` = 'test' or 'train', keeping each label's share.

    Within a label, rows are ordered by a seeded hash of their id, so the
    split depends on the seed and the data only, never on partitioning.
    """
    sizes = {int(r[label]): int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(sizes, test)
    quota = F.element_at(
        F.create_map(*[x for lab, q in quotas.items() for x in (F.lit(lab), F.lit(q))]), F.col(label)
    )
    ranked = rank_within_groups(
        df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col))), [label], ["_h", id_col]
    )
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_h", "_rank", "_group_n")


def stratified_folds(df: DataFrame, label: str, folds: int = 5, id_col: str = "row_id") -> DataFrame:
    """Adds ``fold``: per label, rows in id order cut into ``folds`` consecutive runs.

    Run sizes differ by at most one; the first (n mod folds) runs get the extra row.
    """
    ranked = rank_within_groups(df, [label], [id_col])
    n = F.col("_group_n")
    q = F.floor(n / folds)
    rem = n - q * folds
    r = F.col("_rank")
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor(F.try_divide(r - big, q)))
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank", "_group_n")


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(n, n_correct, accuracy) in one row; accuracy null for no rows."""
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    ).withColumn("accuracy", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")))


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Built from the confusion counts (at most k^2 rows); any 0/0 gives 0.
    """
    conf = pred.groupBy(F.col(label).alias("_l"), F.col(prediction).alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    support = conf.groupBy(F.col("_l").alias("cls")).agg(F.sum("_c").alias("support"))
    predicted = conf.groupBy(F.col("_p").alias("cls")).agg(F.sum("_c").alias("predicted"))
    correct = conf.where(F.col("_l") == F.col("_p")).select(F.col("_l").alias("cls"), F.col("_c").alias("tp"))
    per = (
        support.join(predicted, "cls", "full_outer")
        .join(correct, "cls", "left")
        .select(
            "cls",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
            F.coalesce("support", F.lit(0)).alias("support"),
        )
    )
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.select("cls", "tp", "support", prec.alias("precision"), rec.alias("recall"))
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    per = per.withColumn("f1", f1)
    classes = per.select(
        F.col("cls").cast("string").alias("class"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("long").alias("support"),
    )
    totals = per.agg(
        F.sum("tp").alias("_tp"),
        F.sum("support").alias("_n"),
        F.avg("precision").alias("_mp"),
        F.avg("recall").alias("_mr"),
        F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    n = F.col("_n")
    acc = F.when(n > 0, F.col("_tp") / n).otherwise(F.lit(0.0))
    summary = totals.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("class"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    acc.alias("f1"),
                    n.cast("long").alias("support"),
                ),
                F.struct(
                    F.lit("macro avg").alias("class"),
                    F.col("_mp").alias("precision"),
                    F.col("_mr").alias("recall"),
                    F.col("_mf").alias("f1"),
                    n.cast("long").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("class"),
                    F.when(n > 0, F.col("_wp") / n).otherwise(F.lit(0.0)).alias("precision"),
                    F.when(n > 0, F.col("_wr") / n).otherwise(F.lit(0.0)).alias("recall"),
                    F.when(n > 0, F.col("_wf") / n).otherwise(F.lit(0.0)).alias("f1"),
                    n.cast("long").alias("support"),
                ),
            )
        )
    )
    return classes.unionByName(summary)


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(true_segment, predicted_segment, n): one row per pair that occurs, the cells of a confusion matrix."""
    return pred.groupBy(F.col(label).alias("true_segment"), F.col(prediction).alias("predicted_segment")).agg(
        F.count(F.lit(1)).alias("n")
    )


def adjusted_rand_index(df: DataFrame, a: str, b: str) -> DataFrame:
    """(n_rows, ari): agreement of two labelings of the same rows, corrected for chance.

    The contingency table (one row per label pair that occurs) is the only
    thing aggregated further, so the work after the first grouping is bounded
    by the product of the label counts. Two labelings that each put every row
    in one cluster, or every row alone, agree perfectly (1.0).
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))

    def pairs(c):
        return c * (c - 1) / 2.0

    sum_a = cells.groupBy(a).agg(F.sum("_n").alias("_m")).select(F.sum(pairs(F.col("_m")))).scalar()
    sum_b = cells.groupBy(b).agg(F.sum("_n").alias("_m")).select(F.sum(pairs(F.col("_m")))).scalar()
    out = cells.agg(F.sum("_n").alias("n_rows"), F.sum(pairs(F.col("_n"))).alias("_index"))
    expected = sum_a * sum_b / pairs(F.col("n_rows"))
    best = (sum_a + sum_b) / 2.0
    return out.select(
        F.col("n_rows").cast("long").alias("n_rows"),
        F.when(best == expected, F.lit(1.0)).otherwise((F.col("_index") - expected) / (best - expected)).alias("ari"),
    )
