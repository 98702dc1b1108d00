"""Declarative access policies: column masks, row filters and the roles exempt from them."""

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from reachline.model import tables
from reachline.operators.frames import literal_table
from reachline.sources.warehouse import Snapshot, Transaction

MASK_NPI = "MASK_NPI"
MASK_EMAIL = "MASK_EMAIL"
ROW_ACCESS_POLICY = "RAP_BUSINESS_UNIT"

_POLICIES_PROPERTY = "policies"
_GRANTS_SCHEMA = "role_name string, business_unit_id string"


class PolicyBinding(NamedTuple):
    """A masking or row access policy bound to a column."""

    table_name: str
    column_name: str
    policy_name: str


class Grant(NamedTuple):
    """A role's permission to read the rows of a business unit."""

    role_name: str
    business_unit_id: str


class ColumnTag(NamedTuple):
    """A data classification tag exposed in the column's metadata."""

    table_name: str
    column_name: str
    name: str
    value: str


class MissingPolicyError(RuntimeError):
    """Raised when a required policy is not attached."""


REQUIRED_BINDINGS = (
    PolicyBinding("SILVER.SUBSCRIBER", "NPI", MASK_NPI),
    PolicyBinding("SILVER.SUBSCRIBER", "BUSINESS_UNIT_ID", ROW_ACCESS_POLICY),
)
LAYER_BINDINGS = (
    PolicyBinding("BRONZE.RAW_HCP_SUBSCRIBER", "NPI", MASK_NPI),
    PolicyBinding("BRONZE.RAW_SUBSCRIBERS", "EMAIL_ADDRESS", MASK_EMAIL),
    *REQUIRED_BINDINGS,
    PolicyBinding("GOLD.DIM_SUBSCRIBER", "NPI", MASK_NPI),
)
# Intermediate tables contain the same PII, so they get the same policies.
_INTERMEDIATE_BINDINGS = (
    PolicyBinding("SILVER.CURRENT_SUBSCRIBER", "NPI", MASK_NPI),
    PolicyBinding("SILVER.CURRENT_SUBSCRIBER", "BUSINESS_UNIT_ID", ROW_ACCESS_POLICY),
    PolicyBinding("GOLD.DIM_SUBSCRIBER_STABLE", "NPI", MASK_NPI),
    PolicyBinding("LIVE.FUNNEL", "NPI", MASK_NPI),
)


@dataclass(frozen=True)
class Policies:
    """A complete access configuration. Table and column names are case-insensitive."""

    bindings: tuple[PolicyBinding, ...] = LAYER_BINDINGS + _INTERMEDIATE_BINDINGS
    grants: tuple[Grant, ...] = (Grant("BRAND_OPS_ADMIN", "BU_PHARMA"),)
    tags: tuple[ColumnTag, ...] = (
        ColumnTag("SILVER.SUBSCRIBER", "NPI", "DATA_CLASSIFICATION", "PII"),
    )
    unmasked_roles: tuple[str, ...] = ("PII_VIEWER", "BRAND_OPS_ADMIN", "ACCOUNTADMIN")
    unfiltered_roles: tuple[str, ...] = ("ACCOUNTADMIN",)

    def __post_init__(self) -> None:
        for binding in self.bindings:
            if binding.policy_name not in (MASK_NPI, MASK_EMAIL, ROW_ACCESS_POLICY):
                raise ValueError(f"{binding.policy_name} is not a policy")

    def bound_to(self, table: str) -> list[PolicyBinding]:
        return [
            b
            for b in dict.fromkeys(self.bindings)
            if b.table_name.upper() == table.upper()
        ]

    def units_by_role(self) -> dict[str, list[str]]:
        units = {}
        for role, unit in sorted(set(self.grants)):
            units.setdefault(role, []).append(unit)
        return units

    def require_attached(self) -> None:
        """Raise ``MissingPolicyError`` listing any required bindings that are missing."""
        attached = {
            PolicyBinding(*map(str.upper, binding)) for binding in self.bindings
        }
        missing = [binding for binding in REQUIRED_BINDINGS if binding not in attached]
        if missing:
            raise MissingPolicyError(
                "; ".join(
                    f"{policy} is not attached to {t}.{c}" for t, c, policy in missing
                )
            )

    def attach(self, txn: Transaction) -> None:
        """Persist policies as a warehouse property and grants as a table. Both survive refreshes."""
        self.require_attached()
        if tables.GRANTS not in txn or set(self.grants) != set(
            Policies.stored(txn).grants
        ):
            grants_df = literal_table(
                txn.spark, sorted(set(self.grants)), _GRANTS_SCHEMA
            )
            txn.replace(tables.GRANTS, grants_df.coalesce(1))
        txn.properties[_POLICIES_PROPERTY] = json.loads(
            json.dumps(asdict(self) | {"grants": []})
        )

    @classmethod
    def stored(cls, snapshot: Snapshot) -> "Policies":
        """Load a snapshot's policies. There are no bindings until policies have been attached."""
        config = snapshot.properties.get(_POLICIES_PROPERTY)
        if config is None:
            return cls(bindings=(), grants=(), tags=())
        # Safe to collect: at most one manually entered row per role and business unit.
        has_grants_table = tables.GRANTS in snapshot
        grants = (
            snapshot.read(tables.GRANTS).collect()
            if has_grants_table
            else config["grants"]
        )
        return cls(
            tuple(map(PolicyBinding._make, config["bindings"])),
            tuple(map(Grant._make, sorted(grants))),
            tuple(map(ColumnTag._make, config["tags"])),
            tuple(config["unmasked_roles"]),
            tuple(config["unfiltered_roles"]),
        )


DEFAULT_POLICIES = Policies()


def has_policies(snapshot: Snapshot) -> bool:
    return _POLICIES_PROPERTY in snapshot.properties
