"""Disruption notices as status files arrive one after the other."""

from helpers import ts

from skymart.plans.loads import Warehouse
from skymart.schemas import FLIGHT_STATUSES
from skymart.streaming.notices import first_notices, follow_notices


def test_a_late_file_can_bring_the_first_notice_and_nothing_is_lost_on_resume(spark, scratch):
    """The status rows are made up for this test."""
    wh, day = Warehouse(spark, f"{scratch}/wh"), ts("2016-09-02 10:00:00")

    def arrive(*rows):
        table = [(i, "QX0001", day, status, None, None, ts(f"2016-09-01 {hour}:00:00")) for i, status, hour in rows]
        spark.createDataFrame(table, FLIGHT_STATUSES).coalesce(1).write.mode("append").parquet(f"{scratch}/in/flight_statuses.parquet")
        follow_notices(spark, f"{scratch}/in", wh)
        return {(r.flight_id, r.kind): r.first_notice.hour for r in first_notices(wh).collect()}

    assert arrive((1, "Delayed ", 12), (2, "On Time", 10)) == {(1, "delayed"): 12}
    assert arrive((1, "DELAYED", 11), (1, "On Time", 13), (2, "cancelled", 14)) == {(1, "delayed"): 11, (2, "cancelled"): 14}
