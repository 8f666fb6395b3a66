"""Shared building blocks of the jobs over one delivery folder."""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from procura.config import AsOf, ScoringConfig
from procura.operators import lifecycle, risk, supply
from procura.operators.case_history import apply_commands
from procura.operators.reporting import line_suppliers
from procura.operators.versions import current_line_versions
from procura.session import lasting_folder
from procura.sources.extracts import Extracts


class Delivery:
    """One delivery folder with the frames most jobs build on, each built once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: AsOf | None = None,
                 config: ScoringConfig | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = AsOf.of(as_of)
        self.config = config or ScoringConfig()
        self.tables = Extracts(spark, base_dir)

    @cached_property
    def current_lines(self) -> DataFrame:
        """Current line versions with the fields residual quantities and values read."""
        return current_line_versions(self.tables.po_line_versions.select(
            "line_version_id", "po_line_id", "amendment_version", "effective_at",
            "base_quantity", "ordered_quantity", "line_value_aud", "unit_price_aud",
        ))

    @cached_property
    def exposure(self) -> DataFrame:
        return supply.residual_exposure(self.tables.po_line_versions, self.tables.receipts, self.current_lines)

    @cached_property
    def replayed(self) -> DataFrame:
        return lifecycle.lifecycle_replay(self.tables.commands, self.tables.users)

    def stage_replay(self) -> DataFrame:
        """The replayed commands written once, for jobs that read them several times."""
        self.replayed = self.replayed.checkpoint()
        return self.replayed

    @cached_property
    def projection(self) -> DataFrame:
        return lifecycle.episode_projection(self.replayed)

    @cached_property
    def active_links(self) -> DataFrame:
        return lifecycle.active_episode_link(self.projection)

    @cached_property
    def scored(self) -> DataFrame:
        """Scored candidates without the case link (for jobs that do not read case commands)."""
        return risk.score_candidates(self.tables, self.as_of, self.config)

    @cached_property
    def decided(self) -> DataFrame:
        """Scored candidates with their opening decision against the active episodes."""
        return risk.score_candidates(self.tables, self.as_of, self.config, self.active_links)

    @cached_property
    def line_info(self) -> DataFrame:
        return line_suppliers(self.tables.po_line_versions, self.tables.po_versions)

    def warehouse(self) -> str:
        """This delivery's warehouse, which later applications with the same checkpoint folder go on with.

        It belongs to the folder and its files as they are: another delivery in the same place gets its own.
        """
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.base_dir, "*.parquet"))
        files = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        state = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
        key = hashlib.sha256(f"{os.path.abspath(self.base_dir)} {state}".encode()).hexdigest()[:12]
        return lasting_folder(self.spark, f"procura-warehouse-{key}")

    def case_history(self) -> str:
        """The lasting history of this delivery's cases, with all of its commands applied."""
        history = os.path.join(self.warehouse(), "case_history")
        apply_commands(self.tables.case_commands, self.tables.users, history)
        return history
