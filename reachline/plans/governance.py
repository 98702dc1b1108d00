"""Plans for role-based access control, data retention and email compliance."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.governance import access, retention
from reachline.governance.grants import update_grants
from reachline.governance.policies import LAYER_BINDINGS, PolicyBinding, Grant, Policies
from reachline.jobs.anonymize import anonymize_unsubscribed
from reachline.jobs.bronze import import_raw_tables
from reachline.model import feeds, tables
from reachline.model.feeds import KEY
from reachline.operators.frames import union_all
from reachline.operators.skew import with_unit_row_count
from reachline.plans.defaults import AS_OF
from reachline.reports import compliance
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Warehouse
from reachline.transforms import silver

# Business units each role can read. Duplicate grants count once.
GRANTS = (
    Grant("BRAND_OPS_ADMIN", "BU_PHARMA"),
    Grant("BRAND_OPS_ADMIN", "BU_PHARMA"),
    Grant("DATA_ANALYST", "BU_VACCINES"),
)

# Two administrator edits, including a duplicate grant and a no-op revocation.
GRANT_EDITS = (
    {
        "grant": (
            Grant("DATA_ANALYST", "BU_PHARMA"),
            Grant("DATA_ANALYST", "BU_VACCINES"),
            Grant("PII_VIEWER", "BU_DEVICES"),
            Grant("BRAND_OPS_ADMIN", "BU_PHARMA"),
        )
    },
    {
        "revoke": (
            Grant("BRAND_OPS_ADMIN", "BU_PHARMA"),
            Grant("DATA_ANALYST", "BU_PHARMA"),
            Grant("PII_VIEWER", "BU_RARE"),
        )
    },
)
ROLES = ("ACCOUNTADMIN", "BRAND_OPS_ADMIN", "PII_VIEWER", "DATA_ANALYST")


def masked_npi_read(
    spark: SparkSession,
    folder: str,
    roles: tuple[str, ...] = ("DATA_ANALYST", "PII_VIEWER"),
) -> DataFrame:
    """Read NPIs from the raw profiles with masking applied per role."""
    return _read_raw_column_by_role(spark, folder, feeds.PROFILES, "npi", roles)


def masked_email_read(
    spark: SparkSession,
    folder: str,
    roles: tuple[str, ...] = ("DATA_ANALYST", "BRAND_OPS_ADMIN"),
) -> DataFrame:
    """Read email addresses from the raw contacts with masking applied per role."""
    return _read_raw_column_by_role(
        spark, folder, feeds.CONTACTS, "email_address", roles
    )


def governed_subscriber_read(
    spark: SparkSession,
    folder: str,
    roles: tuple[str, ...] = ROLES,
    grants: tuple[Grant, ...] = GRANTS,
) -> DataFrame:
    """Read the Silver subscriber table per role, with row filters, masking and PII tags applied."""
    raw = RawTables.in_folder(spark, folder)
    subscriber_df = silver.subscriber(raw.profiles, raw.contacts)
    return access.apply_policies_per_role(
        subscriber_df, tables.SUBSCRIBER, roles, Policies(grants=grants)
    )


def grant_and_revoke_access(
    spark: SparkSession,
    folder: str,
    edits: Sequence[Mapping[str, Sequence[Grant]]] = GRANT_EDITS,
    roles: tuple[str, ...] = ROLES,
) -> DataFrame:
    """Summarize what each role can read under the default grants (stage 0) and after each edit."""
    warehouse = Warehouse.scratch(spark)
    raw = RawTables.in_folder(spark, folder)
    with warehouse.transaction() as txn:
        txn.replace(tables.SUBSCRIBER, silver.subscriber(raw.profiles, raw.contacts))
    stage_dfs = []
    for stage, edit in enumerate([{}, *edits]):
        update_grants(warehouse, **edit)
        visibility_df = access.summarize_role_visibility(warehouse.snapshot(), roles)
        stage_dfs.append(visibility_df.selectExpr(f"{stage}L AS stage", "*"))
    return union_all(stage_dfs)


def policy_attachment_audit(
    spark: SparkSession,
    folder: str,
    bindings: tuple[PolicyBinding, ...] = LAYER_BINDINGS,
) -> DataFrame:
    """Count the values each policy binding governs and those it leaves readable."""
    raw = RawTables.in_folder(spark, folder)
    # Current subscribers stand in for the dimension, as the audit does not need its surrogate keys.
    bound_tables = {
        tables.raw_table_name(feeds.PROFILES): with_unit_row_count(raw.profiles),
        tables.raw_table_name(feeds.CONTACTS): with_unit_row_count(raw.contacts),
        tables.SUBSCRIBER: silver.compute_subscriber_counts(raw.profiles, raw.contacts),
        tables.DIM_SUBSCRIBER: with_unit_row_count(
            silver.current_subscriber(raw.profiles, raw.contacts)
        ),
    }
    return access.audit_policy_bindings(bound_tables, Policies(bindings=bindings))


def anonymize_unsubscribed_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly retention job on a scratch copy of the raw profiles and return that copy."""
    warehouse = Warehouse.scratch(spark)
    raw = RawTables.in_folder(spark, folder)
    import_raw_tables(warehouse, raw, (feeds.PROFILES, feeds.CONTACTS))
    anonymize_unsubscribed(warehouse)
    return warehouse.read(tables.raw_table_name(feeds.PROFILES))


def retention_expired_contacts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find opted-out contacts past the retention period, with counts of their remaining PII rows."""
    return retention.find_expired_contacts(RawTables.in_folder(spark, folder), as_of)


def sends_after_opt_out(spark: SparkSession, folder: str) -> DataFrame:
    """Find subscribers who were emailed after opting out."""
    raw = RawTables.in_folder(spark, folder)
    return compliance.find_sends_after_opt_out(raw.sends, raw.opt_outs)


def sends_after_hard_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Find subscribers emailed after a hard bounce, flagging those now marked Held on a list."""
    return compliance.find_sends_after_hard_bounce(RawTables.in_folder(spark, folder))


def consent_at_send_time(spark: SparkSession, folder: str) -> DataFrame:
    """Check each send against the subscriber's consent status as of the send time."""
    raw = RawTables.in_folder(spark, folder)
    return compliance.check_consent_at_send_time(raw.sends, raw.profiles)


def opt_out_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each opt-out to the most recent preceding send."""
    raw = RawTables.in_folder(spark, folder)
    return compliance.attribute_opt_outs(raw.opt_outs, raw.sends)


def _read_raw_column_by_role(
    spark: SparkSession,
    folder: str,
    feed: feeds.Feed,
    column: str,
    roles: tuple[str, ...],
) -> DataFrame:
    df = RawTables.in_folder(spark, folder)[feed].selectExpr(
        KEY, column, "load_timestamp"
    )
    return access.apply_policies_per_role(df, tables.raw_table_name(feed), roles)
