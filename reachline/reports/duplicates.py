"""Identity resolution: find subscriber keys that belong to the same person."""

from pyspark.sql import DataFrame

from reachline.functions.addresses import normalize_email, valid_npi_or_null
from reachline.model.feeds import KEY
from reachline.operators.components import connected_components
from reachline.operators.frames import aggregate
from reachline.operators.skew import salted_join
from reachline.transforms.silver import HAS_KEY


def find_duplicate_clusters(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return each subscriber key with its cluster's minimum key and size.

    Keys are in the same cluster when they are transitively connected by shared NPIs or email
    addresses, including historical rows. Each key is linked only to the minimum key per identifier,
    so an address shared by a million keys produces a million edges rather than half a trillion.
    """
    # Email addresses contain an @ and NPIs do not, so they can share a column without collisions.
    key_identifiers = (
        profiles.selectExpr(KEY, f"{valid_npi_or_null('npi')} AS identifier")
        .union(contacts.selectExpr(KEY, normalize_email("email_address")))
        .where(HAS_KEY)
    )
    valid_identifiers = key_identifiers.where("identifier IS NOT NULL")
    key_ranges = aggregate(
        valid_identifiers, ["identifier"], least=f"min({KEY})", greatest=f"max({KEY})"
    )
    edges = salted_join(
        valid_identifiers, key_ranges.where("least < greatest"), ["identifier"]
    )
    clusters = connected_components(edges.selectExpr(f"{KEY} AS a", "least AS b"))
    return (
        key_identifiers.select(KEY)
        .distinct()
        .join(clusters.withColumnRenamed("node", KEY), KEY, "left")
        .selectExpr(
            KEY,
            f"coalesce(component, {KEY}) AS cluster_key",
            "coalesce(size, 1) AS cluster_size",
        )
    )
