import pytest

from tillhouse.session import overridden, run_concurrently


def test_overridden_settings_are_restored_after_an_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.tillhouse.unset": "x"}
    with pytest.raises(ZeroDivisionError), overridden(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.tillhouse.unset", None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
