"""End-to-end CLI tests, from landing files to reports. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest

from reachline.cli import main
from reachline.governance.policies import MissingPolicyError
from reachline.model import tables
from reachline.sources.warehouse import Warehouse
from tests.datasets import write_landing_file


@pytest.fixture(scope="module")
def installed(spark, tmp_path_factory) -> tuple[str, str]:
    root = tmp_path_factory.mktemp("installed")
    write_landing_file(
        root / "landing",
        "hcp_subscribers.csv",
        "H01,9000000001,,,Oncology,Tier1,,,Opted-In,False,BU_PHARMA,BRAND_CARDIOMET",
        "H02,9000000002,,,Oncology,Tier1,,,Pending,False,BU_PHARMA,BRAND_CARDIOMET",
    )
    write_landing_file(root / "landing", "sent.csv", "J1,,,,H01,2026-07-01 08:00:00")
    write_landing_file(root / "landing", "open.csv", "J1,H01,not a time")
    paths = str(root / "warehouse"), str(root / "landing")
    assert main(["run", *paths, "--as-of", "2026-07-01"]) == 0
    return paths


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (
            ["sql", "SELECT reason_description FROM vw_compliance_loss"],
            "is not Opted-In",
        ),
        (
            ["sql", "SELECT max(npi) FROM bronze_raw_hcp_subscriber", "--role", "ANY"],
            "XXXX0002",
        ),
        (["sql", "SELECT * FROM SEMANTIC.VW_HCP_LINEAGE LIMIT 1"], "DE_Entry"),
        (["lookup", "H01"], "REACHED"),
        (["ask", "Why do we lose people?"], "is not Opted-In"),
        (["read", "gold.dim_subscriber", "DATA_ANALYST"], "XXXXXXXXXX0002"),
        (["freshness", "--as-of", "2026-07-01T12:00"], "OK"),
        (["superseded"], "folder_to_delete"),
    ],
)
def test_report_commands_print_expected_output(installed, capsys, command, shown):
    assert main([command[0], installed[0], *command[1:]]) == 0
    assert shown in capsys.readouterr().out


def test_rejected_command_prints_malformed_values(installed, capsys):
    main(["rejected", installed[0]])
    assert "not a time" in capsys.readouterr().out


def test_health_check_writes_full_report_to_parquet(installed, empty, tmp_path):
    main(["--output", str(tmp_path / "report"), "check", installed[0], empty])
    findings = {
        row["subject"]: row for row in pq.read_table(tmp_path / "report").to_pylist()
    }
    assert not findings["subscriber"]["breached"]
    assert findings["RAW_OPEN"]["breached"]


def test_health_check_fails_when_stored_policy_is_detached(spark, installed, empty):
    def save_policies(policies: dict) -> None:
        with warehouse.transaction() as txn:
            txn.properties["policies"] = policies

    warehouse = Warehouse(spark, installed[0])
    original = warehouse.snapshot().properties["policies"]
    save_policies(
        original | {"bindings": [b for b in original["bindings"] if b[2] != "MASK_NPI"]}
    )
    with pytest.raises(MissingPolicyError, match="MASK_NPI"):
        main(["check", installed[0], empty])
    save_policies(original)


def test_grant_and_revoke_persist_across_runs(installed, capsys):
    def can_read_rows(role: str) -> bool:
        capsys.readouterr()
        main(["read", installed[0], "silver.subscriber", role])
        return "H01" in capsys.readouterr().out

    assert can_read_rows("BRAND_OPS_ADMIN") and not can_read_rows("AUDITOR")
    for role in ("AUDITOR", "BRAND_OPS_ADMIN"):
        main(["grant", installed[0], role, "BU_PHARMA"])
    main(["revoke", installed[0], "BRAND_OPS_ADMIN", "BU_PHARMA"])
    main(["run", *installed])
    assert can_read_rows("AUDITOR") and not can_read_rows("BRAND_OPS_ADMIN")


def test_import_and_maintenance_commands(spark, traced, tmp_path, capsys):
    warehouse_path = str(tmp_path / "warehouse")
    write_landing_file(
        tmp_path / "landing", "sent.csv", "J3,,,,H01,2026-07-01 08:00:00"
    )
    main(["import-raw", warehouse_path, traced])
    main(["load", warehouse_path, str(tmp_path / "landing")])
    main(["compact", warehouse_path, "bronze.raw_sent"])
    with pytest.raises(SystemExit, match="delete: .*raw_hcp_subscriber/write_id="):
        main(["anonymize", warehouse_path])
    main(["refresh", warehouse_path])
    main(["onboard-brands", warehouse_path])
    assert "BRAND_OTHER" in capsys.readouterr().out
    warehouse = Warehouse(spark, warehouse_path)
    assert warehouse.read(tables.OUTREACH_ATTEMPT).count() == 8
    assert (
        warehouse.read(tables.DIM_SUBSCRIBER).where("npi = 'ANONYMIZED'").count() == 1
    )


def test_lists_and_runs_predefined_queries(spark, traced, capsys):
    main(["queries"])
    assert "hcp_funnel" in capsys.readouterr().out
    main(["query", "hcp_funnel", traced])
    assert "Post_Contact_Engagement" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="funnel_in"):
        main(["query", "funnel_in", traced])
