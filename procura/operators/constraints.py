"""Named row-level constraints and natural keys.

A constraint is a SQL predicate over one row; as in a table CHECK, a row violates
it only when the predicate is false, so a NULL predicate passes.  Findings carry
the row's natural key, so a rejected row can be named without its surrogate id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.functions.columns import explode_struct_array
from procura.operators.quality import NATURAL_KEYS
from procura.sources.extracts import ROW_ID, SCHEMAS, Extracts

FINDING_COLUMNS = ["table_name", "row_id", "constraint_name", "natural_key"]

# Constraints on the extracts, by extract: name -> predicate that every row must not make false.
ROW_CONSTRAINTS: dict[str, dict[str, str]] = {
    "po_line_versions": {"positive_ordered_quantity": "ordered_quantity > 0"},
    "delivery_schedules": {"positive_scheduled_quantity": "scheduled_quantity > 0"},
    "receipt_transactions": {
        "nonzero_source_quantity": "source_quantity <> 0",
        "nonzero_base_quantity": "base_quantity is null or base_quantity <> 0",
    },
    "demand_requirements": {"nonnegative_required_quantity": "required_quantity >= 0"},
    "inventory_policies": {
        "valid_interval": "effective_to is null or effective_to > effective_from",
        "nonnegative_safety_stock": "safety_stock_quantity >= 0",
    },
    "product_versions": {
        "valid_interval": "effective_to is null or effective_to > effective_from",
        "positive_integral_conversion_factor": "pack_factor > 0 and pack_factor = floor(pack_factor)",
    },
    "supplier_performance": {
        "valid_window": "window_end > window_start",
        "nonnegative_denominator_count": "denominator_count >= 0",
    },
    "case_commands": {
        "score_range": "candidate_score >= 0 and candidate_score <= 100",
        "valid_suppression_interval": "command <> 'suppress' or expires_at is null or expires_at > effective_at",
    },
}

# Constraint on each receipt allocation (one finding per receipt).
ALLOCATION_CONSTRAINTS = {"nonnegative_allocated_base_quantity": "allocated_base_quantity >= 0"}

# Rows whose keys one task holds in memory to tell repeated ones apart.
ROWS_PER_TASK = 200_000


def natural_key_column(table: str) -> Column:
    """The row's own full key as ``field=value;...``, or ``<table>.id=<row id>`` if it has none or a part is NULL."""
    fallback = F.concat(F.lit(f"{table}.id="), F.col(ROW_ID[table]).cast("string"))
    fields = NATURAL_KEYS.get(table)
    if not fields:
        return fallback
    # concat is NULL as soon as one part is.
    parts = [F.concat(F.lit(f"{';' if i else ''}{name}="), F.col(name).cast("string")) for i, name in enumerate(fields)]
    return F.coalesce(F.concat(*parts), fallback)


def natural_keys(tables: Extracts) -> DataFrame:
    """Natural key of every distinct extract row: (table_name, row_id, natural_key).

    The number of tasks follows the number of rows, so that a task's memory does not grow with the extract.
    """
    counts = dict(_union([
        tables.table(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n") for t in SCHEMAS
    ]).collect())
    parts = [
        tables.table(t).select(
            F.lit(t).alias("table_name"), F.col(ROW_ID[t]).cast("bigint").alias("row_id"),
            natural_key_column(t).alias("natural_key"),
        ).repartition(counts[t] // ROWS_PER_TASK + 1, "row_id", "natural_key").distinct()
        for t in SCHEMAS
    ]
    return _union(parts)


def _violations(df: DataFrame, table: str, constraints: dict[str, str], row_id: Column, key: Column) -> DataFrame:
    """One row per (row, constraint) whose predicate is false."""
    checks = [
        F.struct(F.lit(name).alias("constraint_name"),
                 F.coalesce(~F.expr(predicate), F.lit(False)).alias("_broken"))
        for name, predicate in constraints.items()
    ]
    return (
        df.select(F.lit(table).alias("table_name"), row_id.cast("bigint").alias("row_id"), key.alias("natural_key"),
                  F.inline(F.array(*checks)))
        .filter(F.col("_broken"))
        .select(*FINDING_COLUMNS)
    )


def row_constraint_check(tables: Extracts) -> DataFrame:
    """Extract rows breaking a named constraint; repeated copies of a row give one finding."""
    parts = [
        _violations(tables.table(t), t, constraints, F.col(ROW_ID[t]), natural_key_column(t))
        for t, constraints in ROW_CONSTRAINTS.items()
    ]
    receipts = tables.table("receipt_transactions").select(
        "receipt_id", natural_key_column("receipt_transactions").alias("_key"), "allocations")
    allocs = explode_struct_array(receipts, "allocations", ["receipt_id", "_key"])
    parts.append(_violations(allocs, "receipt_transactions", ALLOCATION_CONSTRAINTS, F.col("receipt_id"),
                             F.col("_key")))
    return _union(parts).distinct()


def scoring_constraint_check(scored: DataFrame) -> DataFrame:
    """Scored candidates outside 0-100 and contributions whose applied points are not gross + cap."""
    key = F.concat(F.lit("po_line_id="), F.col("po_line_id").cast("string"),
                   F.lit(";site_id="), F.col("site_id").cast("string"))
    evaluations = _violations(scored, "candidate_risk_evaluations", {"score_range": "score >= 0 and score <= 100"},
                              F.col("po_line_id"), key)
    contributions = scored.select("po_line_id", "site_id", F.inline_outer("components"))
    contribution_key = F.concat(key, F.lit(";component_code="), F.col("component_code"))
    contributions = _violations(
        contributions, "candidate_risk_contributions",
        {"applied_points_match_cap_adjustment": "applied_points = gross_points + cap_adjustment"},
        F.col("po_line_id"), contribution_key)
    return evaluations.unionByName(contributions)


def episode_constraint_check(projection: DataFrame) -> DataFrame:
    """Episodes whose closing time disagrees with their state."""
    constraints = {
        "closed_state_projection_consistency":
            "(current_state = 'closed' and closed_at is not null) or (current_state <> 'closed' and closed_at is null)",
    }
    key = F.concat(F.lit("exception_episodes.id="), F.col("episode_id").cast("string"))
    return _violations(projection, "exception_episodes", constraints, F.col("episode_id"), key)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
