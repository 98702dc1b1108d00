"""Business rules and service levels as configuration, so policy changes need no logic changes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EligibilityRules:
    """Email eligibility criteria. Values are matched exactly; defaults are the current policy."""

    accepted_consents: tuple[str, ...] = ("Opted-In",)
    approved_specialties: tuple[str, ...] = ("Oncology", "Cardiology", "Endocrinology")
    barred_tiers: tuple[str, ...] = ("Tier3",)
    suppressing_statuses: tuple[str, ...] = ("Held",)


@dataclass(frozen=True)
class ServiceLevels:
    """SLA thresholds for the data product, used by the health checks."""

    max_hours_since_load: int = 24
    max_unexplained_pct: int = 5
    max_lag_factor: int = 2
    lag_window_days: int = 7
    usage_window_days: int = 30
    notice_days: int = 90
    retention_days: int = 400


DEFAULT_RULES = EligibilityRules()
DEFAULT_SERVICE_LEVELS = ServiceLevels()
