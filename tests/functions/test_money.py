import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tillhouse.functions.money import price_in_cents, sum_cents


def exact_cents(price):
    if price is None or not abs(price) < 1e16:
        return None
    return int((Decimal(repr(price)) * 100).to_integral_value(ROUND_HALF_UP))


def test_prices_round_from_shortest_decimal_representation(spark):
    rng = random.Random(1)
    prices = [
        None,
        float("nan"),
        float("-inf"),
        1e16,
        9999999999999998.0,
        1.005,
        -2.675,
        -0.0,
    ]
    prices += [2.0**power for power in range(-10, 55)]
    prices += [
        round(rng.uniform(-1, 1) * 10**magnitude, digits)
        for magnitude in range(17)
        for digits in (0, 2, 3, 12)
        for _ in range(200)
    ]
    prices_df = spark.createDataFrame([(price,) for price in prices], "price double")
    actual = [
        row[0] for row in prices_df.select(price_in_cents(F.col("price"))).collect()
    ]
    assert actual == [exact_cents(price) for price in prices]


def test_totals_are_exact_beyond_64_bits(spark):
    groups = {
        "huge": [10**18 - 1] * 50,
        "mixed": [-(10**18), 7, -1, None],
        "nulls": [None],
    }
    rows = [(name, cents) for name, values in groups.items() for cents in values]
    amounts_df = spark.createDataFrame(rows, "name string, cents bigint")
    assert dict(
        amounts_df.groupBy("name").agg(sum_cents(F.col("cents"))).collect()
    ) == {
        "huge": Decimal("499999999999999999.50"),
        "mixed": Decimal("-9999999999999999.94"),
        "nulls": None,
    }
