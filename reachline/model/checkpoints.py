"""The nine funnel checkpoints, the loss reasons, and the mapping from statuses to flags."""

from enum import IntEnum

UNKNOWN_KEY = -1
UNKNOWN = "UNKNOWN"


class Checkpoint(IntEnum):
    """Keys of the checkpoint dimension, in funnel order."""

    ENTRY = 1
    CONSENT = 2
    SPECIALTY = 3
    TIER = 4
    SUPPRESSION = 5
    JOURNEY = 6
    ATTEMPT = 7
    CONTACT = 8
    ENGAGEMENT = 9


class Reason(IntEnum):
    """Keys of the reason dimension."""

    NONE = UNKNOWN_KEY
    NO_CONSENT = 1
    DO_NOT_CONTACT = 2
    SPECIALTY = 3
    TIER = 4
    SUPPRESSED = 5
    BOUNCED = 6
    OPTED_OUT = 7


FILTER_CHECKPOINTS = (
    Checkpoint.CONSENT,
    Checkpoint.SPECIALTY,
    Checkpoint.TIER,
    Checkpoint.SUPPRESSION,
)
LOSS_REASONS = tuple(reason for reason in Reason if reason != Reason.NONE)

# Statuses that set each flag in the fact table. Any other status leaves all flags false.
PASSED_STATUSES = ("ENTERED", "PASSED", "SENT", "REACHED", "OPENED", "CLICKED")
EXCLUDED_STATUSES = ("EXCLUDED",)
FAILED_STATUSES = ("FAILED", "OPTED_OUT")
