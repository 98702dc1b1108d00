"""Test that the Bloom-filtered join matches a plain left join and shuffles few unmatched rows."""

import pytest

from reachline.llm.findings import BLOOM_FILTER_WORDS, join_findings
from tests.compare import assert_same_rows
from tests.llm.corpora import uses_python_udf


def make_keys_df(spark, count):
    return spark.range(count).selectExpr("id AS doc_key", "-id AS text_key")


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_row_count = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_row_count + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


@pytest.mark.parametrize(
    ("found", "filter_words"),
    [
        pytest.param(100, BLOOM_FILTER_WORDS, id="roomy filter"),
        pytest.param(100, 4, id="crowded filter"),
        pytest.param(100, 1, id="no filter"),
        pytest.param(0, BLOOM_FILTER_WORDS, id="no findings"),
    ],
)
def test_matches_left_join(strained, found, filter_words):
    docs_df = (
        make_keys_df(strained, 500)
        .union(make_keys_df(strained, 150))
        .selectExpr("*", "NULL AS text")
    )
    findings_df = make_keys_df(strained, found).selectExpr("*", "doc_key + 1 AS note")
    joined_df = join_findings(docs_df, findings_df, filter_words)
    expected = [
        (n, -n, None, n + 1 if n < found else None) for n in [*range(500), *range(150)]
    ]
    assert_same_rows(joined_df, expected)
    assert not uses_python_udf(joined_df)


def test_rows_without_findings_bypass_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    findings_df = make_keys_df(session, 500).selectExpr("*", "true AS found")
    joined_df = join_findings(make_keys_df(session, 20_000), findings_df)
    assert sum(row.found is None for row in joined_df.collect()) == 19_500
    assert (
        1000
        <= count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
        < 2000
    )
