"""Delays that travel with an aircraft, on made-up flights."""

from helpers import ts

from skymart.plans.airframes import knock_on_delays
from skymart.schemas import AIRFRAME_ASSIGNMENTS


def test_a_late_arrival_delays_the_next_flights_until_one_takes_over_nothing(spark):
    at = lambda hour: ts(f"2016-09-02 {hour}:00")
    flights = [
        (1, "AAA", at("08:00"), at("09:00"), at("10:00"), 60),
        (2, "BBB", at("09:30"), at("10:40"), at("11:30"), 70),  # 60 of its 70 minutes were handed on
        (3, "AAA", at("11:50"), at("12:00"), None, 10),
        (4, "BBB", at("13:00"), at("13:20"), at("14:00"), 20),  # nothing is known of the arrival before it
    ]
    ops = spark.createDataFrame(
        flights, "flight_id bigint, departure_airport string, scheduled_departure timestamp_ntz, actual_departure timestamp_ntz, actual_arrival timestamp_ntz, delay_minutes bigint"
    )
    plans = [(i, 7, at("01:00")) for i in range(1, 5)] + [(2, 8, at("00:00"))]
    got = knock_on_delays(ops, spark.createDataFrame(plans, AIRFRAME_ASSIGNMENTS)).collect()
    assert [tuple(r) for r in got] == [(1, 7, "AAA", 60, 3, 2, 70)]
