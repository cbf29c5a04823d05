"""Test that jobs with approximate results stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import run_duckdb_query, rows_of, solve_pagerank
from tillhouse.plans.activity.monitoring import (
    approx_active_devices,
    approx_hot_keys,
    approx_latency_quantiles,
)
from tillhouse.plans.graphs.catalogue import product_pagerank


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def test_active_devices(spark, data_dir, tmp_path):
    exact = run_duckdb_query(
        data_dir,
        """
        SELECT grain, date_trunc(grain, event_ts)::DATE, count(DISTINCT device_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM activity_log)
        WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = approx_active_devices(spark, data_dir, str(tmp_path))
    assert all(str(tmp_path) in path for path in estimates.inputFiles())
    assert rows_of(estimates) == [
        (grain, start, pytest.approx(count, rel=0.05, abs=2))
        for grain, start, count in rows_of(exact)
    ]


def test_latency_quantiles(spark, data_dir):
    groups = run_duckdb_query(
        data_dir,
        """
        SELECT received_ts::DATE, lower(trim(event_type, ' ')), list(latency_ms ORDER BY latency_ms)
        FROM activity_log WHERE latency_ms >= 0 GROUP BY ALL
        """,
    )
    actual = rows_of(approx_latency_quantiles(spark, data_dir))
    for row, (day, event_type, latencies) in zip(actual, rows_of(groups), strict=True):
        assert row[:3] == (day, event_type, len(latencies))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            assert estimate in latencies
            assert (
                bisect_left(latencies, estimate)
                <= (quantile + 0.002) * len(latencies) + 1
            )
            assert (
                bisect_right(latencies, estimate)
                >= (quantile - 0.002) * len(latencies) - 1
            )


def test_hot_keys(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """
        SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
        FROM (SELECT COLUMNS('account_id|device_id|sku')::VARCHAR FROM activity_log)
        UNPIVOT (value FOR name IN (account_id, device_id, sku))
        GROUP BY name, value
        """,
    )
    reported = {row[:2]: row[2] for row in rows_of(approx_hot_keys(spark, data_dir))}
    for name, value, count, total in rows_of(exact):
        if (name, value) in reported:
            assert count >= 0.004 * total
            assert abs(reported.pop((name, value)) - count) <= 0.001 * total
        else:
            assert count < 0.005 * total
    assert not reported


def test_product_pagerank(spark, data_dir):
    transitions = run_duckdb_query(
        data_dir,
        """
        SELECT lag(sku) OVER (PARTITION BY device_id ORDER BY event_ts, event_id), sku
        FROM (SELECT DISTINCT * FROM activity_log)
        WHERE lower(trim(event_type, ' ')) = 'view'
            AND device_id IS NOT NULL AND event_ts IS NOT NULL AND sku IS NOT NULL
        """,
    )
    edges = [
        (source, sku, 1)
        for source, sku in rows_of(transitions)
        if source not in (None, sku)
    ]
    in_weights = dict.fromkeys(transitions["sku"].to_pylist(), 0)
    for _, sku, weight in edges:
        in_weights[sku] += weight
    scores = solve_pagerank(sorted(in_weights), edges)
    assert rows_of(product_pagerank(spark, data_dir)) == [
        (sku, in_weights[sku], pytest.approx(score, rel=1e-3))
        for sku, score in scores.items()
    ]
