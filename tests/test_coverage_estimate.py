"""The approximate coverage stays within 5% of the exact count for every pair."""

from __future__ import annotations

from marketframe import jobs


def test_approx_coverage_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    exact = {r.market_pair_id: r.bar_count for r in jobs.bar_coverage(spark, folder).collect()}
    approx = {r.market_pair_id: r.approx_bar_count
              for r in jobs.approx_bar_coverage(spark, folder).collect()}
    assert approx.keys() == exact.keys() and exact
    for pair, n in exact.items():
        assert abs(approx[pair] - n) <= 0.05 * n, (pair, n, approx[pair])
