"""The monthly retention job."""

from pyspark.sql import DataFrame

from reachline.governance.retention import ANONYMIZED, anonymize_profiles
from reachline.model import feeds, tables
from reachline.model.feeds import KEY
from reachline.sources.raw import RawTables
from reachline.sources.warehouse import Warehouse


class OldNumbersRemainError(RuntimeError):
    """Raised when ``folders`` still contain NPIs that were anonymized in the raw table."""

    def __init__(self, folders: list[str], superseded_folders: set[str]):
        self.folders = folders
        remediation = {True: "delete", False: "refresh its table, then delete"}
        steps = "".join(
            f"\n  {remediation[folder in superseded_folders]}: {folder}"
            for folder in folders
        )
        super().__init__(
            f"provider numbers of unsubscribed contacts are still stored:{steps}"
        )


def anonymize_unsubscribed(warehouse: Warehouse) -> None:
    """Overwrite the NPIs of unsubscribed contacts in the stored raw profiles.

    The table is replaced atomically, and Silver and Gold pick up the change on their next refresh.
    Superseded copies written by this run are purged; the library never deletes those from earlier
    runs. The job then scans every stored version of every table with an NPI column and raises
    ``OldNumbersRemainError`` listing the folders that still contain these NPIs, so it succeeds only if
    none remain in the warehouse. Landing files are not scanned.
    """
    table = tables.raw_table_name(feeds.PROFILES)
    with warehouse.transaction() as txn:
        raw = RawTables.stored(txn)
        txn.replace(table, anonymize_profiles(raw.profiles, raw.contacts))

    npi_tables = [name for name in txn if {KEY, "npi"} <= set(txn.schema(name).names)]
    superseded_folders = set(warehouse.purge(npi_tables))
    if folders := _find_folders_with_residual_npis(warehouse, npi_tables, raw.contacts):
        raise OldNumbersRemainError(folders, superseded_folders)


def _find_folders_with_residual_npis(
    warehouse: Warehouse, npi_tables: list[str], contacts_df: DataFrame
) -> list[str]:
    reader = warehouse.spark.read.schema(f"{KEY} string, npi string")
    all_versions_df = reader.parquet(
        *map(warehouse.location, npi_tables), recursiveFileLookup=True
    )
    folder_expr = "regexp_extract(_metadata.file_path, '([^/]+/[^/]+/write_id=[^/]+)', 1) AS folder"
    cleartext_df = all_versions_df.where(f"npi != '{ANONYMIZED}'").selectExpr(
        "*", folder_expr
    )
    folders_df = (
        anonymize_profiles(cleartext_df, contacts_df)
        .where(f"npi = '{ANONYMIZED}'")
        .select("folder")
        .distinct()
    )
    return sorted(warehouse.root.path(folder) for (folder,) in folders_df.collect())
