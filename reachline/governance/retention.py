"""PII retention and anonymization for unsubscribed contacts."""

from datetime import datetime

from pyspark.sql import DataFrame

from reachline.functions.times import lookback_start_literal
from reachline.model.feeds import KEY
from reachline.model.rules import DEFAULT_SERVICE_LEVELS, ServiceLevels
from reachline.operators.frames import aggregate
from reachline.operators.skew import salted_join
from reachline.sources.raw import RawTables
from reachline.transforms.silver import CONTACT_ORDER_COLUMNS

ANONYMIZED = "ANONYMIZED"

_IS_UNSUBSCRIBED = "subscriber_status = 'Unsubscribed'"


def anonymize_profiles(profiles_df: DataFrame, contacts_df: DataFrame) -> DataFrame:
    """Overwrite the NPI in the raw profiles of every contact that has ever unsubscribed.

    This is not full erasure: names and email addresses are retained. Use ``find_expired_contacts``
    to see what remains.
    """
    unsubscribed_df = (
        contacts_df.where(_IS_UNSUBSCRIBED)
        .selectExpr(KEY, "true AS has_left")
        .distinct()
    )
    npi_expr = f"if(has_left, '{ANONYMIZED}', npi) AS npi"
    columns = [npi_expr if name == "npi" else name for name in profiles_df.columns]
    return salted_join(profiles_df, unsubscribed_df, [KEY], "left").selectExpr(*columns)


def find_expired_contacts(
    raw: RawTables,
    as_of: datetime,
    service_levels: ServiceLevels = DEFAULT_SERVICE_LEVELS,
) -> DataFrame:
    """Find unsubscribed contacts whose last opt-out is past retention, with their PII row counts."""
    opt_outs_df = aggregate(raw.opt_outs, [KEY], unsubscribed_at="max(unsub_date_utc)")
    contacts_df = aggregate(
        raw.contacts,
        [KEY],
        subscriber_status=f"max(struct({', '.join(CONTACT_ORDER_COLUMNS)})).subscriber_status",
        email_rows="count(email_address)",
    )
    profiles_df = aggregate(
        raw.profiles,
        [KEY],
        npi_rows=f"count_if(npi != '{ANONYMIZED}')",
        name_rows="count(coalesce(first_name, last_name))",
    )
    return (
        opt_outs_df.where(
            f"unsubscribed_at < {lookback_start_literal(as_of, service_levels.retention_days)}"
        )
        .join(contacts_df.where(_IS_UNSUBSCRIBED), KEY)
        .join(profiles_df, KEY, "left")
        .selectExpr(KEY, "unsubscribed_at", "npi_rows", "name_rows", "email_rows")
        .fillna(0)
    )
