"""DuckDB SQL for the dimension and fact tables."""

from reachline.model import members
from reachline.plans.checkpoints_sql import FLAG_COLUMNS, FUNNEL_CHECKPOINTS
from reachline.plans.silver_sql import (
    CURRENT_PROFILES,
    CURRENT_SUBSCRIBER,
    LATEST_PROFILE_ORDER,
)


def _build_seed_sql(seed: members.DimensionSeed) -> str:
    fields = [field.split() for field in seed.schema.split(",")]
    rows = ", ".join(
        "("
        + ", ".join("NULL" if value is None else repr(value) for value in member)
        + ")"
        for member in seed.members
    )
    columns = ", ".join(
        f"col{i}::{dtype} AS {name}" for i, (name, dtype) in enumerate(fields)
    )
    return f"SELECT {columns} FROM (VALUES {rows})"


DIM_CHECKPOINT = _build_seed_sql(members.CHECKPOINTS)
DIM_REASON = _build_seed_sql(members.REASONS)
DIM_BU_BRAND = _build_seed_sql(members.BU_BRANDS)

CHECKPOINT_USAGE = f"""
SELECT d.*, count(c.checkpoint_key) AS fact_rows
FROM ({DIM_CHECKPOINT}) d LEFT JOIN ({FUNNEL_CHECKPOINTS}) c USING (checkpoint_key)
GROUP BY ALL
"""

REASON_USAGE = f"""
SELECT d.*, count(c.reason_key) AS fact_rows
FROM ({DIM_REASON}) d LEFT JOIN ({FUNNEL_CHECKPOINTS}) c USING (reason_key)
GROUP BY ALL
"""

ONBOARDED_BU_BRANDS = f"""
{DIM_BU_BRAND}
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY business_unit_id, brand_id),
       business_unit_id, NULL, brand_id, NULL
FROM (
    SELECT business_unit_id, brand_id FROM raw_hcp_subscriber
    WHERE business_unit_id IS NOT NULL AND brand_id IS NOT NULL
    EXCEPT SELECT business_unit_id, brand_id FROM ({DIM_BU_BRAND})
)
"""

_ATTRIBUTES = "npi, specialty, hcp_tier, license_state, institution_name, business_unit_id, brand_id"

DIM_SUBSCRIBER = f"""
SELECT row_number() OVER (ORDER BY subscriber_key, {_ATTRIBUTES}, subscriber_status)
           AS subscriber_sk,
       subscriber_key, {_ATTRIBUTES}, subscriber_status
FROM ({CURRENT_SUBSCRIBER})
UNION ALL BY NAME
SELECT -1 AS subscriber_sk, 'UNKNOWN' AS subscriber_key, 'UNKNOWN' AS business_unit_id,
       'UNKNOWN' AS brand_id, 'UNKNOWN' AS subscriber_status
"""

MERGED_SUBSCRIBERS = f"""
WITH first_run AS (
    SELECT subscriber_key, [{_ATTRIBUTES}] AS first_values FROM raw_hcp_subscriber
    WHERE load_timestamp < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY subscriber_key ORDER BY {LATEST_PROFILE_ORDER}) = 1
)
SELECT row_number() OVER (ORDER BY first_values IS NULL, subscriber_key) AS subscriber_sk,
       subscriber_key, {_ATTRIBUTES},
       CASE WHEN first_values IS NULL THEN 'INSERTED'
            WHEN first_values IS DISTINCT FROM [{_ATTRIBUTES}] THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS merge_action
FROM ({CURRENT_PROFILES}) LEFT JOIN first_run USING (subscriber_key)
WHERE subscriber_key IS NOT NULL
"""

FACT = f"""
WITH numbered AS (
    SELECT subscriber_key, rank() OVER (ORDER BY subscriber_key) AS position,
           business_unit_id = 'BU_PHARMA' AND brand_id = 'BRAND_CARDIOMET' AS is_seeded_brand
    FROM ({CURRENT_PROFILES})
)
SELECT ifnull(position, -1) AS subscriber_sk, if(is_seeded_brand, 1, -1)::BIGINT AS bu_brand_key,
       checkpoint_key, reason_key, event_status, {FLAG_COLUMNS}
FROM ({FUNNEL_CHECKPOINTS}) LEFT JOIN numbered USING (subscriber_key)
"""
