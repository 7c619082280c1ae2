"""Quality of scored plies: confusion matrix, class report, held-out metrics.

Inputs are any tables with ``label``, ``predicted_label`` and the three
probabilities, so the same jobs serve validation, test and ad-hoc tables.
Everything is a grouped count over the 3 x 3 cells, then arithmetic on
those few rows; division by zero gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knightwatch import LABELS
from knightwatch.operators.model import PROB_COLUMNS


def _label_table(df: DataFrame, name: str) -> DataFrame:
    return df.sparkSession.createDataFrame([(i, lab) for i, lab in enumerate(LABELS)], f"_pos int, {name} string")


def confusion_matrix(scored: DataFrame, actual: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Nine rows, every (actual, predicted) pair, with the ply count."""
    counts = scored.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("plies")
    )
    cells = scored.sparkSession.createDataFrame(
        [(i * 3 + j, a, b) for i, a in enumerate(LABELS) for j, b in enumerate(LABELS)],
        "_pos int, actual string, predicted string",
    )
    return (
        F.broadcast(cells)
        .join(counts, ["actual", "predicted"], "left")
        .orderBy("_pos")
        .select("actual", "predicted", F.coalesce("plies", F.lit(0)).cast("bigint").alias("plies"))
    )


def _per_class(scored: DataFrame, actual: str, predicted: str, group: list[str]) -> DataFrame:
    """Per group and class: correct, predicted count, actual count.

    One pass: nine conditional counts per group, then unpivoted to rows.
    """
    a, p = F.col(actual), F.col(predicted)
    aggs = []
    for i, lab in enumerate(LABELS):
        aggs += [
            F.count_if((a == lab) & (p == lab)).alias(f"_tp{i}"),
            F.count_if(p == lab).alias(f"_np{i}"),
            F.count_if(a == lab).alias(f"_na{i}"),
        ]
    wide = scored.groupBy(*group).agg(*aggs)
    stack = ", ".join(f"'{lab}', _tp{i}, _np{i}, _na{i}" for i, lab in enumerate(LABELS))
    out = wide.selectExpr(*[f"`{g}`" for g in group], f"stack({len(LABELS)}, {stack}) as (label, _tp, _np, _na)")
    prec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_np")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_na")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    return out.withColumns({"precision": prec, "recall": rec, "f1_score": f1, "support": F.col("_na")})


def classification_report(scored: DataFrame, actual: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted.

    Only classes that occur as actual or predicted get a row and enter the
    averages. The macro row's support is all plies.
    """
    per = _per_class(scored, actual, predicted, []).filter((F.col("_np") > 0) | (F.col("_na") > 0))
    per = per.withColumn("_pos", F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col("label")))
    body = per.select("_pos", "label", "precision", "recall", "f1_score", F.col("support").cast("bigint"))
    total = F.sum("support")
    macro = per.agg(
        F.lit(10).alias("_pos"), F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"), F.avg("f1_score").alias("f1_score"), total.cast("bigint").alias("support"),
    )

    def wavg(c):
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total.cast("double")), F.lit(0.0))

    weighted = per.agg(
        F.lit(11).alias("_pos"), F.lit("weighted avg").alias("label"), wavg("precision").alias("precision"),
        wavg("recall").alias("recall"), wavg("f1_score").alias("f1_score"), total.cast("bigint").alias("support"),
    )
    return body.unionByName(macro).unionByName(weighted).orderBy("_pos").drop("_pos")


def model_metrics(
    scored: DataFrame, actual: str = "label", predicted: str = "predicted_label", split: str = "split",
    weighted_for: tuple[str, ...] = ("test",),
) -> DataFrame:
    """Per split: log loss, accuracy, macro precision/recall/F1, weighted F1.

    Log loss is the mean of -ln(max(p_true, 1e-15)); macro scores average
    over the classes that occur in that split; weighted F1 only for the
    splits in ``weighted_for``.
    """
    p_true = F.coalesce(*[F.when(F.col(actual) == lab, F.col(c)) for lab, c in zip(LABELS, PROB_COLUMNS)])
    base = scored.groupBy(split).agg(
        F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("log_loss"),
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("accuracy"),
    )
    per = _per_class(scored, actual, predicted, [split]).filter((F.col("_np") > 0) | (F.col("_na") > 0))
    macro = per.groupBy(split).agg(
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1_score").alias("f1_macro"),
        F.coalesce(
            F.try_divide(F.sum(F.col("f1_score") * F.col("support")), F.sum("support").cast("double")), F.lit(0.0)
        ).alias("_f1w"),
    )
    return base.join(macro, split).select(
        split, "log_loss", "accuracy", "precision_macro", "recall_macro", "f1_macro",
        F.when(F.col(split).isin(list(weighted_for)), F.col("_f1w")).alias("f1_weighted"),
    )
