"""Reports over an existing warehouse, whether reloads, deliveries or both have filled it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skymart.operators.joins import BROADCAST_ROW_LIMIT, rows_at_most
from skymart.plans import loads
from skymart.plans.loads import Warehouse
from skymart.plans.pipeline import scheduled_within
from skymart.plans.statuses import STATUS_COLUMNS, flight_operations, statuses_of
from skymart.schemas import FLIGHT_STATUSES
from skymart.sources.dimensions import Dimension


class StoredTables:
    """What reports read, taken from the warehouse at ``root``: no source is read and no mart is rebuilt."""

    def __init__(self, spark: SparkSession, root: str, window: tuple[str, str] | None = None):
        """``window`` = (start, end) limits flight operations to flights scheduled in ``[start, end)``."""
        self.spark, self.window = spark, window
        self.wh = Warehouse(spark, root)

    @cached_property
    def airports(self) -> Dimension:
        return self.wh.dimension("airports")

    @cached_property
    def mart(self) -> DataFrame:
        """The mart that deliveries keep current; the one built last if there have been none."""
        if self.wh.mart.exists():
            return self.wh.mart.metrics()
        return loads.read_mart(self.wh)

    @cached_property
    def operations(self) -> DataFrame:
        """Flights with their newest status; without a status log, all flights lack one."""
        if self.wh.exists("statuses"):
            statuses = loads.stored_statuses(self.wh).select(*STATUS_COLUMNS)
        else:
            statuses = self.spark.createDataFrame([], FLIGHT_STATUSES)
        flights = self.wh.raw("flights")
        if self.window is None:
            return flight_operations(flights, statuses)
        flights = scheduled_within(flights, self.window)
        return flight_operations(flights, statuses_of(statuses, flights, rows_at_most(flights, BROADCAST_ROW_LIMIT)), bound_by=flights)
