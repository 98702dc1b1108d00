"""Manage the grants table, which maps roles to the business units they can access.

Reads use the grants in effect at read time. Loads and refreshes never modify existing grants.
"""

from collections.abc import Iterable
from dataclasses import replace

from reachline.governance.policies import (
    DEFAULT_POLICIES,
    Grant,
    Policies,
    has_policies,
)
from reachline.sources.warehouse import Warehouse


def update_grants(
    warehouse: Warehouse, grant: Iterable[Grant] = (), revoke: Iterable[Grant] = ()
) -> None:
    """Apply grants, then revocations, in a single transaction.

    Adding an existing grant or revoking a missing one is a no-op. A warehouse without access
    policies gets the defaults first.
    """
    with warehouse.transaction() as txn:
        policies = Policies.stored(txn) if has_policies(txn) else DEFAULT_POLICIES
        grants = {*policies.grants, *grant} - set(revoke)
        replace(policies, grants=tuple(grants)).attach(txn)
