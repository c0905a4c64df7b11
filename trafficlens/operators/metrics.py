"""Held-out metrics of an error model: AUC, accuracy, false negatives, samples.

All metrics take a scored table with ``label`` (1.0 error, 0.0 not) and
``score`` (the error probability) or ``prediction``.

The exact AUC is the Mann-Whitney statistic: the share of (error,
non-error) pairs where the error row scores higher, ties counting one half.
It never forms pairs.  Rows are counted per distinct score, and each score
needs only the number of non-error rows with a lower score, a running total
in score order computed by :func:`trafficlens.operators.ordering.running_totals`.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.operators.ordering import running_totals
from trafficlens.session import reliable_checkpoint

DIGITS = 4
SAMPLE_COLUMNS = (S.PATH, S.STATUS, S.LATENCY, "label", "prediction")


def score_table(scored: DataFrame) -> tuple[DataFrame, int]:
    """Error and non-error rows per distinct score, materialised, with its size.

    Every metric of a threshold rule is a sum over this table, so one pass
    over the scored rows serves the AUC and the counts at any threshold.
    """
    table = reliable_checkpoint(
        scored.groupBy("score").agg(
            F.count_if(F.col("label") == 1.0).cast("double").alias("pos"),
            F.count_if(F.col("label") != 1.0).cast("double").alias("neg"),
        )
    )
    return table, table.count()


def auc_from_table(table: DataFrame, rows: int) -> float | None:
    """Mann-Whitney AUC from per-score counts; None without both classes."""
    cumulative = running_totals(table, [F.asc("score")], {"neg_upto": F.col("neg")})
    row = cumulative.agg(
        F.sum(F.col("pos") * (F.col("neg_upto") - F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    ).first()
    p, n = row["p"] or 0.0, row["n"] or 0.0
    if p == 0 or n == 0:
        return None
    return row["wins"] / (p * n)


def counts_at(table: DataFrame, threshold: float) -> dict:
    """Test rows, accuracy and false negatives when predicting score > threshold."""
    above = F.col("score") > threshold
    row = table.agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum(F.when(above, F.col("pos")).otherwise(F.col("neg"))).alias("correct"),
        F.sum(F.when(~above, F.col("pos"))).alias("fn"),
    ).first()
    total = int(row["rows"] or 0)
    return {
        "accuracy": None if total == 0 else row["correct"] / total,
        "false_negatives": int(row["fn"] or 0),
        "test_rows": total,
    }


def exact_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve with ties counted half; None without both classes."""
    return auc_from_table(*score_table(scored))


def binned_auc(scored: DataFrame, num_bins: int = 1000) -> float | None:
    """AUC from MLlib's evaluator, which groups scores into at most ``num_bins``."""
    classes = scored.agg(
        F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") != 1.0).alias("n")
    ).first()
    if not classes["p"] or not classes["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=num_bins
    )
    return float(evaluator.evaluate(scored))


def confusion_counts(scored: DataFrame) -> dict:
    """Test rows, correct predictions and false negatives in one pass."""
    row = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
        F.count_if((F.col("label") == 1.0) & (F.col("prediction") == 0.0)).alias("false_negatives"),
    ).first()
    total = int(row["test_rows"])
    return {
        "accuracy": None if total == 0 else row["correct"] / total,
        "false_negatives": int(row["false_negatives"]),
        "test_rows": total,
    }


def bround4(value: float | None) -> float | None:
    """Round half to even to 4 places, matching ``F.bround``."""
    if value is None:
        return None
    from decimal import ROUND_HALF_EVEN, Decimal

    return float(Decimal(repr(float(value))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN))


def model_metrics(scored: DataFrame, threshold: float = 0.5) -> dict:
    """auc (exact), accuracy, false_negatives and test_rows of a scored table."""
    table, rows = score_table(scored)
    out = counts_at(table, threshold)
    out["auc"] = bround4(auc_from_table(table, rows))
    out["accuracy"] = bround4(out["accuracy"])
    return out


def prediction_samples(scored: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` scored rows by path, status, latency, label, prediction."""
    return scored.select(*SAMPLE_COLUMNS).orderBy(
        *[F.asc_nulls_first(c) for c in SAMPLE_COLUMNS]
    ).limit(n)
