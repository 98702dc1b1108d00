"""Null-safe SQL predicates on status columns."""

from reachline.model.checkpoints import (
    EXCLUDED_STATUSES,
    FAILED_STATUSES,
    PASSED_STATUSES,
)


def _status_in(statuses: tuple[str, ...]) -> str:
    status_literals = ", ".join(f"'{status}'" for status in statuses)
    return f"coalesce(event_status IN ({status_literals}), false)"


IS_PASSED = _status_in(PASSED_STATUSES)
IS_EXCLUDED = _status_in(EXCLUDED_STATUSES)
IS_FAILED = _status_in(FAILED_STATUSES)
IS_LOST = _status_in(EXCLUDED_STATUSES + FAILED_STATUSES)

IS_HARD_BOUNCE = "lower(bounce_category) <=> 'hard bounce'"
