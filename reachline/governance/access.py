"""Role-based table access.

Policies are applied at read time and never modify stored data. This is not a security boundary on
its own: anyone with access to the Parquet files can read everything, so give consumers these
DataFrames rather than access to the warehouse folder.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from reachline.catalog import Catalog
from reachline.functions.masks import mask_email, mask_npi
from reachline.governance.policies import (
    MASK_EMAIL,
    MASK_NPI,
    DEFAULT_POLICIES,
    REQUIRED_BINDINGS,
    ROW_ACCESS_POLICY,
    PolicyBinding,
    Policies,
)
from reachline.model import tables
from reachline.operators.frames import aggregate, union_all
from reachline.sources.warehouse import Snapshot

_MASKS = {MASK_NPI: mask_npi, MASK_EMAIL: mask_email}


def apply_governance(
    df: DataFrame, table: str, role: str, policies: Policies = DEFAULT_POLICIES
) -> DataFrame:
    """Apply the row filters, column masks and tags of ``table`` for ``role``, in that order."""
    return _apply_policies(df, table, lit(role), policies)


def read_table_as_role(snapshot: Snapshot, table: str, role: str) -> DataFrame:
    """Read a warehouse table with its policies applied. Raise if a required policy is missing."""
    policies = _load_attached_policies(snapshot)
    return apply_governance(Catalog(snapshot).read(table), table, role, policies)


def register_views_for_role(snapshot: Snapshot, role: str) -> None:
    """Register each table as a governed temp view for ``role``, e.g. ``silver_subscriber``."""
    policies = _load_attached_policies(snapshot)
    catalog = Catalog(snapshot)
    for table in catalog.tables:
        governed_df = apply_governance(catalog.read(table), table, role, policies)
        governed_df.createOrReplaceTempView(table.replace(".", "_"))


def summarize_role_visibility(snapshot: Snapshot, roles: tuple[str, ...]) -> DataFrame:
    """Count visible subscriber rows and unmasked NPIs per role and business unit."""
    subscribers_df = snapshot.read(tables.SUBSCRIBER).selectExpr(
        "*", "npi AS stored_npi"
    )
    return aggregate(
        apply_policies_per_role(
            subscribers_df, tables.SUBSCRIBER, roles, _load_attached_policies(snapshot)
        ),
        ["role_name", "business_unit_id"],
        visible_rows="count(*)",
        clear_npi_rows="count_if(npi = stored_npi)",
    )


def apply_policies_per_role(
    df: DataFrame,
    table: str,
    roles: tuple[str, ...],
    policies: Policies = DEFAULT_POLICIES,
) -> DataFrame:
    """Return the rows visible to each role for an access audit, using a single table scan."""
    per_role_df = df.select(explode(lit(list(roles))).alias("role_name"), "*")
    return _apply_policies(per_role_df, table, col("role_name"), policies)


def audit_policy_bindings(
    counts_by_table: Mapping[str, DataFrame], policies: Policies
) -> DataFrame:
    """Count, per binding, the governed values and those still readable by an unprivileged role.

    A value stays readable if the mask returns it unchanged, such as an email with no ``@``.
    ``counts_by_table`` maps each bound table's name to a DataFrame with a ``row_count`` column.
    """
    policies.require_attached()

    def audit_binding(binding: PolicyBinding) -> DataFrame:
        value = col(binding.column_name.lower())
        mask = _MASKS.get(binding.policy_name)
        is_readable = mask(value) == value if mask else lit(False)
        return (
            counts_by_table[binding.table_name.lower()]
            .where(value.isNotNull())
            .withColumn("is_readable", is_readable)
            .select(
                *(
                    lit(field_value).alias(name)
                    for name, field_value in binding._asdict().items()
                ),
                lit(binding in REQUIRED_BINDINGS).alias("is_required"),
                expr("coalesce(sum(row_count), 0) AS governed_values"),
                expr(
                    "coalesce(sum(row_count) FILTER (WHERE is_readable), 0) AS readable_values"
                ),
            )
        )

    return union_all(map(audit_binding, dict.fromkeys(policies.bindings)))


def _load_attached_policies(snapshot: Snapshot) -> Policies:
    policies = Policies.stored(snapshot)
    policies.require_attached()
    return policies


def _apply_policies(
    df: DataFrame, table: str, role: Column, policies: Policies
) -> DataFrame:
    masked_columns = {}
    for _, column, policy in policies.bound_to(table):
        value = col(column.lower())
        if policy == ROW_ACCESS_POLICY:
            is_visible = role.isin(*policies.unfiltered_roles)
            for grantee, business_units in policies.units_by_role().items():
                is_visible |= (role == grantee) & value.isin(business_units)
            df = df.where(is_visible)
        else:
            is_privileged = role.isin(*policies.unmasked_roles)
            masked_columns[column.lower()] = when(is_privileged, value).otherwise(
                _MASKS[policy](value)
            )
    df = df.withColumns(masked_columns)
    for tag in policies.tags:
        if tag.table_name.upper() == table.upper():
            column = tag.column_name.lower()
            df = df.withMetadata(
                column, df.schema[column].metadata | {tag.name: tag.value}
            )
    return df
