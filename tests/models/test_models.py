"""Test model accuracy on held-out weeks and check for data leakage."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    timestamp_at,
    make_checkout,
    run_duckdb_query,
    rows_of,
    write_tables,
)
from tillhouse.models import convergence
from tillhouse.models.demand import brand_demand_forecast
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.returns import (
    return_risk_model,
    score_return_risk,
    train_return_model,
)
from tillhouse.models.segments import account_segments
from tillhouse.operators.factorisation import factorise
from tillhouse.operators.factors import top_k_unseen_items
from tillhouse.session import MIN_BLOCK_ROWS_KEY, overridden
from tillhouse.sources.tables import read_table

CUTOFF = datetime(2024, 3, 18)
SALES_SQL = """
    (FROM (SELECT account_id, placed_ts, unnest(basket, recursive := true) FROM checkouts)
    WHERE quantity > 0 AND sku IS NOT NULL)
"""


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """The edge-case dataset, with labels flipped and checkouts doubled from the cutoff onward."""
    tables = generate_edge_case_tables()
    for row in [row for row in tables["checkouts"] if row["placed_ts"] >= CUTOFF]:
        row["was_returned"] = not row["was_returned"]
        extra = make_checkout(
            1000 + row["checkout_id"], row["placed_ts"], [("B", 99, Decimal(1))]
        )
        tables["checkouts"].append(row | extra)
    return write_tables(tmp_path_factory.mktemp("other-future"), **tables)


def split_purchases_at_cutoff(data_dir):
    """Return the SKUs each account bought before the cutoff, and those bought on or after it."""
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    sql = f"SELECT account_id, placed_ts, sku FROM {SALES_SQL} WHERE account_id IS NOT NULL"
    for account, placed_ts, sku in rows_of(run_duckdb_query(data_dir, sql)):
        (train_skus if placed_ts < CUTOFF else holdout_skus)[account].add(sku)
    return train_skus, holdout_skus


def validate_recommendations(recommendations, train_skus):
    recommended = defaultdict(list)
    all_skus = set().union(*train_skus.values())
    for account, rank, sku in recommendations:
        recommended[account].append(sku)
        assert rank == len(recommended[account])
    assert set(recommended) <= set(train_skus)
    for account, purchased in train_skus.items():
        candidates = all_skus - purchased
        top_skus = recommended[account]
        assert (
            len(top_skus)
            == len(candidates.intersection(top_skus))
            == min(10, len(candidates))
        )
    return recommended


def test_return_risk_meets_auc_and_calibration_targets(spark, sample_dir):
    scored = rows_of(return_risk_model(spark, sample_dir))
    positives, negatives = (
        np.array([p for _, p, label in scored if label is x]) for x in (True, False)
    )
    area_under_curve = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert area_under_curve >= 0.62
    labelled = np.concatenate([positives, negatives])
    assert labelled.mean() == pytest.approx(len(positives) / len(labelled), abs=0.05)


def test_return_risk_scores_every_holdout_order_without_label_leakage(
    spark, awkward_dir, other_future_dir, tmp_path
):
    scored = rows_of(return_risk_model(spark, awkward_dir, str(tmp_path)))
    holdout_sql = (
        f"SELECT checkout_id, was_returned FROM checkouts WHERE placed_ts >= '{CUTOFF}'"
    )
    assert [(key, label) for key, _, label in scored] == rows_of(
        run_duckdb_query(awkward_dir, holdout_sql)
    )
    assert all(0 <= probability <= 1 for _, probability, _ in scored)

    tables = [
        read_table(spark, awkward_dir, name) for name in ("checkouts", "products")
    ]
    from_saved_model = score_return_risk(*tables, str(tmp_path / "model"))
    for rescored_df in (from_saved_model, return_risk_model(spark, other_future_dir)):
        risk_by_id = {row[0]: row[1] for row in rows_of(rescored_df)}
        assert [risk_by_id[row[0]] for row in scored] == pytest.approx(
            [row[1] for row in scored]
        )


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (False, 0), (True, 1)])
def test_return_risk_with_unlabelled_or_single_class_data(
    spark, tmp_path, label, expected
):
    orders = [
        make_checkout(1, timestamp_at(), was_returned=label),
        make_checkout(2, CUTOFF),
    ]
    scored = return_risk_model(spark, write_tables(tmp_path, checkouts=orders))
    assert rows_of(scored) == [(2, expected, None)]


def test_training_stops_on_convergence_and_raises_at_max_iterations(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = f"{data_root}/sf0.01"
    labelled = read_table(spark, data_dir, "checkouts").dropna(subset="was_returned")
    train_args = labelled, read_table(spark, data_dir, "products"), str(tmp_path)
    assert 2 < train_return_model(*train_args).stages[-1].summary.numIterations < 10

    monkeypatch.setattr(convergence, "MAX_ITERATIONS", 2)
    with pytest.raises(convergence.NotConvergedError, match="the return model"):
        train_return_model(*train_args)
    with pytest.raises(convergence.NotConvergedError, match="k-means"):
        account_segments(spark, data_dir)


def test_account_return_history_increases_return_risk(spark, tmp_path):
    orders = [
        make_checkout(
            n,
            timestamp_at(minutes=n),
            account_id=2**40 + n % 20,
            was_returned=n % 20 < 5 or n % 7 == 0,
        )
        for n in range(400)
    ]
    orders += [
        make_checkout(400 + n, CUTOFF, account_id=2**40 + n) for n in (0, 10, 99)
    ]
    scored = rows_of(return_risk_model(spark, write_tables(tmp_path, checkouts=orders)))
    frequent_returner_risk, rare_returner_risk, new_account_risk = (
        risk for _, risk, _ in scored
    )
    assert frequent_returner_risk > new_account_risk > rare_returner_risk


def test_segments_are_compact(spark, sample_dir):
    rows = np.array(rows_of(account_segments(spark, sample_dir)))
    points, labels = np.log1p(rows[:, 1:4]), rows[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_segments_with_few_accounts_and_a_constant_feature(spark, tmp_path):
    mixed_basket = [(None, 2, None), ("A", 4, None), ("A", 0, None), None]
    baskets = {1: mixed_basket, 2: [], 3: [("A", -1, None)]}
    orders = [
        make_checkout(key, timestamp_at(), basket, account_id=key)
        for key, basket in baskets.items()
    ]
    orders += [
        make_checkout(4, timestamp_at(), account_id=4, basket=None),
        make_checkout(5, timestamp_at()),
    ]
    rows = rows_of(account_segments(spark, write_tables(tmp_path, checkouts=orders)))
    assert [row[:4] for row in rows] == [
        (1, 1, 2, 3),
        (2, 1, 0, 0),
        (3, 1, 0, 0),
        (4, 1, 0, 0),
    ]
    assert rows[0][4] != rows[1][4] == rows[2][4] == rows[3][4]


def test_recommendations_are_independent_of_partitioning_and_hot_key_splitting(
    spark, data_root
):
    baseline = rows_of(product_recommendations(spark, f"{data_root}/sf0.01"))
    settings = {
        "spark.sql.shuffle.partitions": "37",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings | {MIN_BLOCK_ROWS_KEY: "10"}):
        assert (
            rows_of(product_recommendations(spark, f"{data_root}/sf0.01")) == baseline
        )


def test_factors_satisfy_normal_equations_with_a_hot_user(spark, at_scale):
    interactions = np.random.default_rng(1).random((40, 6000)) < 0.02
    interactions[0] = True
    pairs = spark.createDataFrame(
        np.argwhere(interactions).tolist(), "user bigint, item bigint"
    )
    factors = factorise(pairs, rank=3, penalty=0.1, confidence=4.0, sweeps=1)
    users, items = (
        np.array([features for _, features in rows_of(df)]) for df in factors
    )
    for features, seen_items in zip(users, (items[mask] for mask in interactions)):
        lhs = (
            items.T @ items
            + 4 * seen_items.T @ seen_items
            + 0.1 * len(seen_items) * np.eye(3)
        )
        assert features == pytest.approx(
            np.linalg.solve(lhs, 5 * seen_items.sum(axis=0)), abs=1e-4
        )


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    train_skus, holdout_skus = split_purchases_at_cutoff(sample_dir)
    recommended = validate_recommendations(
        rows_of(product_recommendations(spark, sample_dir)), train_skus
    )
    buyer_counts = Counter(
        sku for purchased in train_skus.values() for sku in purchased
    )
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    hits = baseline_hits = 0
    for account, purchased in train_skus.items():
        hits += not holdout_skus[account].isdisjoint(recommended[account])
        unseen = [sku for sku in best_sellers if sku not in purchased]
        baseline_hits += not holdout_skus[account].isdisjoint(unseen[:10])
    assert hits >= 1.2 * baseline_hits


def test_recommendations_ignore_holdout_checkouts(
    spark, at_scale, awkward_dir, other_future_dir
):
    recommendations = rows_of(product_recommendations(spark, awkward_dir))
    validate_recommendations(recommendations, split_purchases_at_cutoff(awkward_dir)[0])
    assert rows_of(product_recommendations(spark, other_future_dir)) == recommendations


def test_top_k_unseen_items_across_shards(spark):
    rng = np.random.default_rng(1)
    users, items = (
        rng.integers(-2, 3, (count, 4)).astype(float) for count in (3000, 25)
    )
    seen = rng.random((3000, 25)) < rng.random((3000, 1)) * 1.1
    expected = [
        (user, item, rank)
        for user, scores in enumerate(users @ items.T)
        for rank, item in enumerate(
            sorted(
                np.flatnonzero(~seen[user]).tolist(), key=lambda item: -scores[item]
            )[:3],
            1,
        )
    ]
    factors = [
        spark.createDataFrame(
            list(enumerate(matrix.tolist())), "id int, features array<float>"
        )
        for matrix in (users, items)
    ]
    pairs = spark.createDataFrame(np.argwhere(seen).tolist(), "user int, item int")
    assert rows_of(top_k_unseen_items(*factors, pairs, 3, shard_items=10)) == sorted(
        expected
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    sql = f"""
        SELECT brand, placed_ts::DATE - DATE '{CUTOFF.date()}', sum(quantity)::BIGINT
        FROM {SALES_SQL} JOIN products USING (sku) GROUP BY ALL
    """
    units = Counter(
        {
            (brand, day): total
            for brand, day, total in rows_of(run_duckdb_query(sample_dir, sql))
        }
    )
    ((brand_count,),) = rows_of(
        run_duckdb_query(sample_dir, "SELECT count(DISTINCT brand) FROM products")
    )
    forecasts = rows_of(brand_demand_forecast(spark, sample_dir))
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 14 * brand_count
    error = baseline_error = 0
    for brand, forecast_date, forecast, actual in forecasts:
        day = (forecast_date - CUTOFF.date()).days
        assert 0 <= day < 14 and actual == units[brand, day]
        error += abs(forecast - actual)
        baseline_error += abs(units[brand, day % 7 - 7] - actual)
    assert error < baseline_error


def test_forecast_ignores_holdout_checkouts(spark, awkward_dir, other_future_dir):
    forecasts, perturbed_forecasts = (
        rows_of(brand_demand_forecast(spark, data_dir).drop("actual_units"))
        for data_dir in (awkward_dir, other_future_dir)
    )
    assert forecasts == perturbed_forecasts
    assert all(0 <= row[2] < float("inf") for row in forecasts)
