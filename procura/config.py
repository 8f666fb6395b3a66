"""Run parameters shared by the jobs.

Every operator takes its evaluation instant explicitly.  ``EXTRACT_AS_OF`` is the
instant the delivered extracts were cut at (18:00 at +10:00), used by the
ready-made jobs in :mod:`procura.plans.jobs` when no other instant is given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

EXTRACT_AS_OF = dt.datetime(2026, 6, 30, 8, 0, tzinfo=UTC)

# Receiving sites.  The extracts carry no site table; site ids are small integers.
SITE_IDS = (1, 2, 3, 4, 5)


@dataclass(frozen=True)
class AsOf:
    """An evaluation instant (timezone-aware, normalised to UTC)."""

    instant: dt.datetime

    def __post_init__(self) -> None:
        if self.instant.tzinfo is None:
            raise ValueError("as-of instant must be timezone-aware")
        object.__setattr__(self, "instant", self.instant.astimezone(UTC))

    @property
    def date(self) -> dt.date:
        """The UTC calendar date of the instant."""
        return self.instant.date()

    @classmethod
    def of(cls, value: "AsOf | dt.datetime | None") -> "AsOf":
        if value is None:
            return cls(EXTRACT_AS_OF)
        if isinstance(value, AsOf):
            return value
        return cls(value)


@dataclass(frozen=True)
class ScoringConfig:
    """Thresholds of the risk rules and the case-opening policy."""

    stale_after_hours: int = 26
    family_caps: tuple[tuple[str, int], ...] = (
        ("delivery", 40),
        ("inventory", 30),
        ("visibility_data", 15),
        ("supplier", 15),
        ("consequence", 15),
    )
    otif_threshold: str = "0.85"
    otif_min_observations: int = 20
    decline_min_recent: int = 8
    decline_min_prior: int = 12
    decline_drop: str = "0.10"
    decline_recent_ceiling: str = "0.90"
    high_value: int = 50_000
    very_high_value: int = 150_000
    controlled_value: int = 100_000
    lead_time_ratio: str = "1.20"
    shortfall_ratio: str = "0.25"
    lead_time_baseline_days: float | None = None
    mitigated_line_ids: tuple[int, ...] = field(default_factory=tuple)
    sites: tuple[int, ...] = SITE_IDS
