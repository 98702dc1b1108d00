"""Seed data for the three small dimensions. These values appear verbatim in reports."""

from dataclasses import dataclass


@dataclass(frozen=True)
class DimensionSeed:
    """Key column, schema and seed rows that a dimension table always contains."""

    key: str
    schema: str
    members: tuple[tuple, ...]


# Funnel checkpoints and the Silver source that each is derived from.
CHECKPOINTS = DimensionSeed(
    "checkpoint_key",
    "checkpoint_key bigint, checkpoint_id string, checkpoint_name string, funnel_stage string,"
    " step_sequence bigint, built_from string",
    (
        (-1, "UNKNOWN", "Unknown Checkpoint", "UNKNOWN", None, "n/a"),
        (
            1,
            "CP_001",
            "DE_Entry",
            "AUTOMATION_STUDIO",
            0,
            "SILVER.SUBSCRIBER (as landed)",
        ),
        (
            2,
            "CP_002",
            "Consent_DNC_Filter",
            "AUTOMATION_STUDIO",
            1,
            "SILVER.SUBSCRIBER (CONSENT_STATUS / DO_NOT_CONTACT_FLAG)",
        ),
        (
            3,
            "CP_003",
            "Specialty_Eligibility_Filter",
            "AUTOMATION_STUDIO",
            2,
            "SILVER.SUBSCRIBER (SPECIALTY)",
        ),
        (
            4,
            "CP_004",
            "Tier_Engagement_Filter",
            "AUTOMATION_STUDIO",
            3,
            "SILVER.SUBSCRIBER (HCP_TIER)",
        ),
        (
            5,
            "CP_005",
            "Final_Send_Ready_Filter",
            "AUTOMATION_STUDIO",
            4,
            "SILVER.SUPPRESSION_STATE",
        ),
        (6, "CP_006", "Journey_Entry", "JOURNEY", 5, "SILVER.JOURNEY_STATUS"),
        (7, "CP_007", "Outreach_Attempt", "OUTREACH", 6, "SILVER.OUTREACH_ATTEMPT"),
        (8, "CP_008", "Contact_Outcome", "CONTACT", 7, "SILVER.OUTREACH_EVENT"),
        (
            9,
            "CP_009",
            "Post_Contact_Engagement",
            "ENGAGEMENT",
            8,
            "SILVER.OUTREACH_EVENT",
        ),
    ),
)

# Loss reasons, whether each is intentional, and the responsible team.
REASONS = DimensionSeed(
    "reason_key",
    "reason_key bigint, reason_code string, reason_description string, reason_category string,"
    " is_intentional boolean, responsible_party string, responsible_party_type string",
    (
        (
            -1,
            "UNKNOWN",
            "No reason captured",
            "UNKNOWN",
            False,
            "UNASSIGNED",
            "UNKNOWN",
        ),
        (
            1,
            "NO_CONSENT",
            "ConsentStatus is not Opted-In",
            "CONSENT",
            True,
            "Compliance_Team",
            "COMPLIANCE_RULE",
        ),
        (
            2,
            "DO_NOT_CONTACT",
            "DoNotContactFlag is set",
            "CONSENT",
            True,
            "Compliance_Team",
            "COMPLIANCE_RULE",
        ),
        (
            3,
            "SPECIALTY_INELIGIBLE",
            "Specialty not on approved list",
            "ELIGIBILITY",
            True,
            "Brand_Ops",
            "BUSINESS_RULE",
        ),
        (
            4,
            "TIER3_LOW_ENGAGEMENT",
            "Tier 3 HCP with no recent engagement",
            "ELIGIBILITY",
            True,
            "Brand_Ops",
            "BUSINESS_RULE",
        ),
        (
            5,
            "DUPLICATE_OR_PRIOR_BOUNCE",
            "Duplicate record or prior hard bounce on file",
            "SUPPRESSION",
            False,
            "Data_Quality_Team",
            "DATA_QUALITY",
        ),
        (
            6,
            "CONTACT_FAILURE",
            "Email bounced on send",
            "CONTACT",
            False,
            "Deliverability_Team",
            "DELIVERY_BEHAVIOR",
        ),
        (
            7,
            "OPT_OUT_AFTER_CONTACT",
            "HCP unsubscribed after being reached",
            "ENGAGEMENT",
            True,
            "Compliance_Team",
            "COMPLIANCE_RULE",
        ),
    ),
)

# Initial business units and brands.
BU_BRANDS = DimensionSeed(
    "bu_brand_key",
    "bu_brand_key bigint, business_unit_id string, bu_name string, brand_id string,"
    " brand_name string",
    (
        (-1, "UNKNOWN", "Unknown BU", "UNKNOWN", "Unknown Brand"),
        (1, "BU_PHARMA", "Pharma Business Unit", "BRAND_CARDIOMET", "CardioMet"),
    ),
)
