"""Check that sketch-based estimates stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest

from reachline.plans import engagement, engagement_sql
from tests.compare import run_sql


@pytest.fixture(params=["given", "awkward", "empty"])
def setting(request, settings, given_data):
    """Use the largest "given" dataset so the sketches exceed capacity and must approximate."""
    session, data_dir = settings[request.param]
    return session, str(given_data / "sf0.1") if request.param == "given" else data_dir


def test_distinct_reach_is_within_five_percent(setting):
    _, exact = run_sql(setting[1], engagement_sql.EXACT_DISTINCT_REACH)
    estimates = {
        row[:2]: row for row in engagement.approx_distinct_reach(*setting).collect()
    }
    assert len(estimates) == len(exact)
    for event_type, month, row_count, hcp_count in exact:
        estimate = estimates[event_type, month]
        assert estimate.event_rows == row_count
        assert estimate.approx_hcps == pytest.approx(hcp_count, rel=0.05, abs=2)


def test_delay_quantile_rank_error_is_within_half_a_percent(setting):
    exact = dict(run_sql(setting[1], engagement_sql.SORTED_OPEN_DELAYS)[1])
    estimates = engagement.approx_open_delay_quantiles(*setting).collect()
    assert len(estimates) == len(exact)
    for month, count, *quantiles in estimates:
        delays = exact[month]
        assert count == len(delays)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.005) * count), 1)
            max_rank = min(ceil((probability + 0.005) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_heavy_openers_include_all_frequent_keys_and_no_rare_keys(setting):
    exact = dict(run_sql(setting[1], engagement_sql.OPENS_PER_KEY)[1])
    total = sum(exact.values())
    actual = engagement.approx_heavy_openers(*setting).collect()
    assert {key for key, opens in exact.items() if opens >= 0.01 * total} <= {
        r[0] for r in actual
    }
    for key, estimate, reported_total in actual:
        assert reported_total == total
        assert exact[key] >= 0.005 * total
        assert abs(estimate - exact[key]) <= 0.005 * total
