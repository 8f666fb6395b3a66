"""Declared schemas of the twelve extracts and a reader that applies them.

Schemas are declared, never inferred: a column that changes type upstream fails
the read instead of silently changing a job's meaning.  Ids are 64-bit integers,
quantities ``decimal(18,4)`` in base units, money ``decimal(18,2)`` AUD and
timestamps UTC.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITMENT = (
    "struct<commitment_id: bigint, source_commitment_ref: string, committed_quantity: decimal(18,4), "
    "committed_date: date, channel: string, observed_at: timestamp, supersedes_commitment_id: bigint>"
)
ALLOCATION = (
    "struct<allocation_sequence: int, allocation_bucket: string, delivery_schedule_id: bigint, "
    "allocated_base_quantity: decimal(18,4)>"
)

SCHEMAS: dict[str, str] = {
    "product_versions": (
        "product_version_id bigint, product_id bigint, sku string, description string, category string, "
        "base_uom string, pack_uom string, pack_factor decimal(18,8), effective_from timestamp, "
        "effective_to timestamp, recorded_at timestamp"
    ),
    "inventory_policies": (
        "policy_id bigint, product_id bigint, site_id int, safety_stock_quantity decimal(18,4), "
        "criticality string, policy_source string, effective_from timestamp, effective_to timestamp"
    ),
    "users": (
        "user_id bigint, user_code string, display_name string, role_classification string, actor_type string, "
        "active_from timestamp, active_to timestamp"
    ),
    "supplier_performance": (
        "snapshot_id bigint, supplier_id bigint, site_id int, definition_version string, window_start date, "
        "window_end date, as_of_date date, numerator_count int, denominator_count int, otif_rate decimal(8,4), "
        "sample_sufficient boolean, recorded_at timestamp"
    ),
    "po_versions": (
        "po_version_id bigint, po_id bigint, po_number string, supplier_id bigint, supplier_code string, "
        "supplier_name string, amendment_version int, buyer_group string, currency_code string, order_date date, "
        "order_status string, effective_at timestamp, recorded_at timestamp"
    ),
    "po_line_versions": (
        "line_version_id bigint, po_line_id bigint, po_id bigint, canonical_line_key string, line_number int, "
        "product_id bigint, site_id int, amendment_version int, ordered_quantity decimal(18,4), order_uom string, "
        "base_quantity decimal(18,4), unit_price_aud decimal(18,2), line_value_aud decimal(18,2), need_date date, "
        "requested_date date, line_status string, effective_at timestamp, recorded_at timestamp"
    ),
    "delivery_schedules": (
        "schedule_id bigint, po_line_id bigint, source_schedule_key string, schedule_version int, "
        "scheduled_quantity decimal(18,4), requested_date date, confirmed_date date, expected_date date, "
        f"schedule_status string, commitments array<{COMMITMENT}>"
    ),
    "receipt_transactions": (
        "receipt_id bigint, po_line_id bigint, source_system string, receipt_document string, "
        "receipt_item_sequence string, transaction_type string, source_quantity decimal(18,4), source_uom string, "
        "base_quantity decimal(18,4), posted_at timestamp, corrects_receipt_id bigint, recorded_at timestamp, "
        f"allocations array<{ALLOCATION}>"
    ),
    "inventory_snapshots": (
        "snapshot_id bigint, product_id bigint, site_id int, snapshot_at timestamp, snapshot_version int, "
        "on_hand_quantity decimal(18,4), allocated_quantity decimal(18,4), available_quantity decimal(18,4), "
        "in_transit_quantity decimal(18,4), corrects_snapshot_id bigint, recorded_at timestamp"
    ),
    "demand_requirements": (
        "requirement_id bigint, product_id bigint, site_id int, source_requirement_ref string, "
        "requirement_version int, requirement_type string, required_date date, required_quantity decimal(18,4), "
        "corrects_requirement_id bigint, recorded_at timestamp"
    ),
    "case_commands": (
        "command_id bigint, episode_id bigint, command_sequence bigint, command string, idempotency_key string, "
        "effective_at timestamp, actor_user_id bigint, po_line_id bigint, site_id int, "
        "candidate_score decimal(5,2), severity string, predecessor_episode_id bigint, to_state string, "
        "owner_user_id bigint, approver_user_id bigint, reason_code string, reason_text string, "
        "evidence_reference string, expires_at timestamp, due_at timestamp, supersedes_action_id bigint, "
        "payload string"
    ),
    "line_outcomes": (
        "po_line_id bigint, site_id int, outcome_window_start date, outcome_window_end date, material_late boolean, "
        "days_late int, attributed_stockout boolean, adverse_realised boolean, observable_source_signal boolean"
    ),
}

# The id column of each extract (its first column).
ROW_ID = {name: ddl.split(" ", 1)[0] for name, ddl in SCHEMAS.items()}

# Extracts whose repeated rows are copies of one source row, keyed by their id.
COPIED_ROWS = ("receipt_transactions", "demand_requirements", "case_commands")

# Extracts used for evaluation only; jobs that score or load never read them.
EVALUATION_ONLY = ("line_outcomes",)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_extract(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(os.path.join(base_dir, f"{name}.parquet"))


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """One row per source row: repeated copies collapse on the extract's id."""
    if name in COPIED_ROWS:
        return df.dropDuplicates([ROW_ID[name]])
    return df


class Extracts:
    """Lazily read extracts of one delivery folder.

    Attribute access returns the raw extract (``tables.receipt_transactions``);
    the ``distinct_*`` properties collapse repeated copies.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Extracts":
        """Extracts backed by ready DataFrames (tests, derived deliveries)."""
        tables = cls(spark, "")
        tables._cache.update(frames)
        return tables

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_extract(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def receipts(self) -> DataFrame:
        """Receipt transactions, one row per receipt_id."""
        return distinct_rows(self.table("receipt_transactions"), "receipt_transactions")

    @cached_property
    def demand(self) -> DataFrame:
        """Demand requirements, one row per requirement_id."""
        return distinct_rows(self.table("demand_requirements"), "demand_requirements")

    @cached_property
    def commands(self) -> DataFrame:
        """Case commands, one row per command_id."""
        return distinct_rows(self.table("case_commands"), "case_commands")
