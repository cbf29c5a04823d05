from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import rows_of
from tillhouse.functions import clock
from tillhouse.session import overridden

TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30, 0, 1),
    datetime(2024, 3, 11),
    datetime(2024, 11, 3, 1, 30),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, zone):
    time_col = F.col("time")
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = spark.range(1).select(
            F.explode(F.array(*map(clock.moment, TIMESTAMPS))).alias("time")
        )
        actual = rows_of(
            timestamps_df.select(
                clock.from_instant(clock.to_instant(time_col)),
                clock.epoch_micros(time_col),
                clock.hour_start(time_col),
                clock.week_start(time_col),
            )
        )
    assert actual == [
        (
            value,
            (value - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            value.replace(minute=0, second=0, microsecond=0),
            value.date() - timedelta(value.weekday()),
        )
        for value in TIMESTAMPS
    ]
