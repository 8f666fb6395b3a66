"""Evaluation against hidden outcome labels.

Outcome labels are never read by scoring; these operators only compare decisions
and signals with what happened later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.operators.risk import BANDS, RULES, TRIGGERED
from procura.operators.versions import ACTIVE_STATUSES, current_line_versions

CLASSES = ("true_positive", "false_positive", "false_negative", "true_negative")


def confusion_counts(df: DataFrame, signal: Column, label: Column) -> DataFrame:
    """Counts of the four classes of ``signal`` against ``label``; all four rows always present."""
    s = F.coalesce(signal, F.lit(False))
    y = F.coalesce(label, F.lit(False))
    one = df.agg(
        F.count_if(s & y).alias("true_positive"),
        F.count_if(s & ~y).alias("false_positive"),
        F.count_if(~s & y).alias("false_negative"),
        F.count_if(~s & ~y).alias("true_negative"),
    )
    stacked = ", ".join(f"'{c}', {c}" for c in CLASSES)
    return one.select(F.expr(f"stack(4, {stacked}) as (opportunity_class, line_count)")).select(
        "opportunity_class", F.col("line_count").cast("bigint")
    )


def outcome_confusion(outcomes: DataFrame) -> DataFrame:
    """Observable source signal against realised adverse outcome, over all outcome rows."""
    return confusion_counts(outcomes, F.col("observable_source_signal"), F.col("adverse_realised"))


def score_outcome_confusion(decisions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Opening decisions (signal: an opening basis) against realised adverse outcomes."""
    j = decisions.select("po_line_id", "opening_basis").join(
        outcomes.select("po_line_id", "adverse_realised"), "po_line_id"
    )
    return confusion_counts(j, F.col("opening_basis").isNotNull(), F.col("adverse_realised"))


def outcome_evaluation(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How well each severity band and each triggered rule picks out the lines that went wrong.

    Covers scored lines with an outcome; ``scored`` has their ``band`` and ``components``.  A line belongs to its band
    and to every rule that triggered, even if a cap cut its points.  ``adverse_rate`` is the share of a group's lines
    that went wrong, ``adverse_share`` the share of all lines gone wrong that the group holds; both are NULL where
    there is nothing to divide by.  A group without lines keeps its row.
    """
    happened = {"adverse_count": "adverse_realised", "late_count": "material_late", "stockout_count": "attributed_stockout"}
    labels = outcomes.groupBy("po_line_id").agg(*[F.bool_or(c).alias(c) for c in happened.values()])
    triggered = F.filter("components", lambda c: c["availability_status"] == TRIGGERED)
    groups = F.concat(
        F.array(F.struct(F.lit("band").alias("dimension"), F.col("band").alias("value"))),
        F.transform(triggered, lambda c: F.struct(F.lit("rule").alias("dimension"), c["component_code"].alias("value"))))
    counts = scored.join(labels, "po_line_id").select(F.inline(groups), *happened.values()).groupBy(
        "dimension", "value").agg(
        F.count(F.lit(1)).alias("line_count"), *[F.count_if(c).alias(name) for name, c in happened.items()])
    every = scored.sparkSession.createDataFrame(
        [("band", band) for band in BANDS] + [("rule", rule.code) for rule in RULES], "dimension string, value string")
    table = every.join(counts, ["dimension", "value"], "left").fillna(0)
    adverse = F.sum(F.when(F.col("dimension") == "band", F.col("adverse_count"))).over(Window.partitionBy())
    return table.withColumns({
        "adverse_rate": F.try_divide("adverse_count", "line_count"),
        "adverse_share": F.try_divide(F.col("adverse_count"), adverse),
    })


def outcome_consistency(outcomes: DataFrame, lines: DataFrame, receipts: DataFrame, as_of: AsOf) -> DataFrame:
    """Lines whose outcome label is missing or disagrees with the line and its later receipts."""
    cur = current_line_versions(lines, ["line_status"]).select(
        "po_line_id", F.col("line_status").isin(*ACTIVE_STATUSES).alias("is_open")
    )
    future = (
        receipts.filter(F.col("posted_at") > F.lit(as_of.instant)).select("po_line_id").distinct()
        .withColumn("has_future_receipt", F.lit(True))
    )
    labels = outcomes.groupBy("po_line_id").agg(
        F.max(F.col("adverse_realised").cast("int")).alias("adverse"),
        F.max(F.col("material_late").cast("int")).alias("late"),
        F.max(F.col("attributed_stockout").cast("int")).alias("stockout"),
        F.max((F.col("material_late") & F.col("days_late").isNull()).cast("int")).alias("late_no_days"),
        F.lit(True).alias("has_outcome"),
    )
    j = cur.join(labels, "po_line_id", "left").join(future, "po_line_id", "left")
    fut = F.coalesce("has_future_receipt", F.lit(False))
    defect = (
        F.when(F.col("has_outcome").isNull(), F.lit("MISSING_OUTCOME"))
        .when(~F.col("is_open") & fut, F.lit("FUTURE_RECEIPT_ON_CLOSED_LINE"))
        .when((F.col("adverse") == 1) & (F.col("late") == 0) & (F.col("stockout") == 0), F.lit("ADVERSE_WITHOUT_CAUSE"))
        .when(F.col("late_no_days") == 1, F.lit("LATE_WITHOUT_DAYS"))
    )
    return j.select("po_line_id", defect.alias("defect")).filter(F.col("defect").isNotNull())
