"""Tests for column masking, row-level access and tags. All NPIs and emails are synthetic."""

import pytest
from pyspark.sql.functions import col

from reachline.functions.masks import mask_email, mask_npi
from reachline.governance.access import apply_governance, read_table_as_role
from reachline.governance.policies import (
    LAYER_BINDINGS,
    DEFAULT_POLICIES,
    ROW_ACCESS_POLICY,
    PolicyBinding,
    Grant,
    MissingPolicyError,
    Policies,
)
from reachline.model import tables
from reachline.operators.frames import literal_table
from reachline.plans import governance, operations, silver


@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        (mask_npi, {"1234567890": "XXXXXXXXXX7890", "12": "XXXXXXXXXX12", None: None}),
        (
            mask_email,
            {
                "jo@x.example": "j***@x.example",
                "a@b@c": "a***@c",
                "@a@b": "@***@b",
                " jo@": " ***@",
                "\U0001f600o@x": "\U0001f600***@x",
                "two\nlines@x": "t***@x",
                "none": "none",
                "@x.example": "@x.example",
                "": "",
                None: None,
            },
        ),
    ],
)
def test_masks_return_expected_values(spark, mask, expected):
    values_df = literal_table(spark, zip(expected), "value string")
    assert dict(values_df.select("value", mask(col("value"))).collect()) == expected


@pytest.mark.parametrize(
    ("role", "rows", "is_masked"),
    [
        ("ACCOUNTADMIN", 12, False),
        ("BRAND_OPS_ADMIN", 11, False),
        ("DATA_ANALYST", 1, True),
        ("PII_VIEWER", 0, False),
        ("accountadmin", 0, True),
    ],
)
def test_applies_row_access_and_masking_by_role(spark, traced, role, rows, is_masked):
    policies = Policies(
        grants=(*DEFAULT_POLICIES.grants * 2, Grant("DATA_ANALYST", "BU_OTHER"))
    )
    governed_df = apply_governance(
        silver.silver_subscriber(spark, traced), tables.SUBSCRIBER, role, policies
    )
    assert [row.npi.startswith("X") for row in governed_df.collect()] == [
        is_masked
    ] * rows
    assert governed_df.schema["npi"].metadata == {"DATA_CLASSIFICATION": "PII"}


def test_multi_role_read_preserves_pii_tag(spark, traced):
    governed_df = governance.governed_subscriber_read(spark, traced)
    assert governed_df.schema["npi"].metadata == {"DATA_CLASSIFICATION": "PII"}


def test_missing_required_policy_raises_error_with_policy_name(spark, traced):
    incomplete_bindings = tuple(
        binding
        for binding in LAYER_BINDINGS
        if binding.policy_name != ROW_ACCESS_POLICY
    )
    with pytest.raises(MissingPolicyError, match=ROW_ACCESS_POLICY):
        governance.policy_attachment_audit(spark, traced, incomplete_bindings)
    with pytest.raises(MissingPolicyError, match=ROW_ACCESS_POLICY):
        operations.health_check_run(
            spark, traced, policies=Policies(bindings=incomplete_bindings)
        )


def test_rejects_unknown_policy_name():
    with pytest.raises(ValueError, match="MASK_NIP"):
        Policies(bindings=(PolicyBinding("SILVER.SUBSCRIBER", "NPI", "MASK_NIP"),))


def test_role_based_read_requires_attached_policies(warehouse):
    with pytest.raises(MissingPolicyError):
        read_table_as_role(warehouse.snapshot(), tables.SUBSCRIBER, "DATA_ANALYST")
    custom_policies = Policies(grants=(Grant("AUDITOR", "BU_RARE"),))
    with warehouse.transaction() as txn:
        custom_policies.attach(txn)
    assert Policies.stored(warehouse.snapshot()) == custom_policies
