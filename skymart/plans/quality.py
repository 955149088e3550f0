"""Data-quality checks, orphan lists and reconciliations of the source feeds.

Checks are computed over distinct rows carrying their number of copies, so a
row delivered a million times costs one row in the shuffle and every count
still covers all delivered rows.  Failing rows can be set aside (quarantined)
together with the names of the checks they fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators.joins import bounded_broadcast, growing, tasks_for
from skymart.sources.dimensions import Dimension

CANONICAL_STATUSES = ["Scheduled", "On Time", "Delayed", "Departed", "Arrived", "Cancelled"]


def with_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` with ``copies``, the number of times each was delivered."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def known_keys(df: DataFrame, cols: Sequence[str], flag: str) -> DataFrame:
    """Distinct key values of ``df`` with a true ``flag``, as a lookup side."""
    return bounded_broadcast(df.select(*cols).distinct().withColumn(flag, F.lit(True)), bound_by=df)


def flag_known(df: DataFrame, keys: DataFrame, on: Sequence[str], flag: str) -> DataFrame:
    """Left-join a key table and turn its flag into a non-null boolean."""
    return df.join(keys, list(on), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def with_conflicts(distinct_rows: DataFrame, key: Sequence[str], flag: str = "__conflict") -> DataFrame:
    """``distinct_rows`` with ``flag``: whether another distinct row has the same key.

    A row whose key has a null conflicts with none.  Such rows are spread by
    their content, so that many of them do not meet in one task.
    """
    complete = F.lit(True)
    for col in key:
        complete = complete & F.col(col).isNotNull()
    alone = F.when(~complete, F.xxhash64(*distinct_rows.columns))
    per_key = Window.partitionBy(*key, alone)
    return distinct_rows.withColumn(flag, complete & (F.count(F.lit(1)).over(per_key) >= 2))


def check_counts(flagged: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per check with the number of delivered rows failing it (0 allowed).

    ``flagged`` holds distinct rows with ``copies``; each check is a boolean
    over a distinct row, except ``repeated_row`` which counts copies beyond
    the first.
    """
    sums = [F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint").alias(name) for name, cond in checks.items()]
    sums.append(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("repeated_row"))
    wide = flagged.agg(*sums)
    names = list(checks) + ["repeated_row"]
    return wide.unpivot([], names, "check", "bad_rows").select("check", "bad_rows")


def failed_checks(checks: dict[str, Column]) -> Column:
    """Names of the checks a distinct row fails, plus repeated_row if it has copies."""
    names = [F.when(cond, F.lit(name)) for name, cond in checks.items()]
    names.append(F.when(F.col("copies") > 1, F.lit("repeated_row")))
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def quarantine_split(flagged: DataFrame, checks: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into (failing rows with their check names, passing rows).

    A row that only has copies passes (its first copy is loaded) but is also
    listed as repeated.
    """
    named = flagged.withColumn("failed_checks", failed_checks(checks))
    bad = named.where(F.size("failed_checks") > 0)
    failing = F.lit(False)
    for cond in checks.values():
        failing = failing | F.coalesce(cond, F.lit(False))
    return bad, flagged.where(~failing)


# Flights -------------------------------------------------------------------


def flight_checks_frame(flights: DataFrame, airports: Dimension, aircrafts: Dimension) -> tuple[DataFrame, dict[str, Column]]:
    """Distinct flight rows with copies and the columns the flight checks need."""
    codes = airports.side(airports.df.select(F.col("airport_code").alias("__code"), F.lit(True).alias("__known")))
    dep = codes.select(F.col("__code").alias("departure_airport"), F.col("__known").alias("__dep_known"))
    arr = codes.select(F.col("__code").alias("arrival_airport"), F.col("__known").alias("__arr_known"))
    ac = aircrafts.side(aircrafts.df.select("aircraft_code", F.lit(True).alias("__ac_known")))
    flagged = (
        with_copies(flights)
        .join(dep, "departure_airport", "left")
        .join(arr, "arrival_airport", "left")
        .join(ac, "aircraft_code", "left")
    )
    checks = {
        "null_key": F.col("flight_id").isNull() | F.col("flight_no").isNull(),
        "unknown_airport": F.col("__dep_known").isNull() | F.col("__arr_known").isNull(),
        "unknown_aircraft": F.col("__ac_known").isNull(),
        "arrival_not_after_departure": F.coalesce(
            F.col("scheduled_arrival") <= F.col("scheduled_departure"), F.lit(False)
        ),
    }
    return flagged, checks


def validate_flights(flights: DataFrame, airports: Dimension, aircrafts: Dimension) -> DataFrame:
    flagged, checks = flight_checks_frame(flights, airports, aircrafts)
    return check_counts(flagged, checks)


# Statuses ------------------------------------------------------------------


def status_checks_frame(statuses: DataFrame, flights: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    flagged = flag_known(with_copies(statuses), known_keys(flights, ["flight_id"], "__known"), ["flight_id"], "__known")
    checks = {
        "unknown_flight": ~F.col("__known"),
        "noncanonical_status": ~F.coalesce(F.col("status").isin(*CANONICAL_STATUSES), F.lit(False)),
        "arrived_without_times": (F.col("status") == "Arrived")
        & (F.col("actual_departure").isNull() | F.col("actual_arrival").isNull()),
    }
    return flagged, checks


def validate_flight_statuses(statuses: DataFrame, flights: DataFrame) -> DataFrame:
    flagged, checks = status_checks_frame(statuses, flights)
    return check_counts(flagged, checks)


# Tickets and passes ----------------------------------------------------------

SEGMENT = ["flight_id", "ticket_no"]


def ticket_checks_frame(tickets: DataFrame, flights: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    flagged = with_conflicts(with_copies(tickets), SEGMENT)
    flagged = flag_known(flagged, known_keys(flights, ["flight_id"], "__known"), ["flight_id"], "__known")
    checks = {
        "unknown_flight": ~F.col("__known"),
        "null_amount": F.col("amount").isNull(),
        "null_flight_no": F.col("flight_no").isNull(),
        "conflicting_segment": F.col("__conflict"),
    }
    return flagged, checks


def validate_ticket_flights(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    flagged, checks = ticket_checks_frame(tickets, flights)
    return check_counts(flagged, checks)


def pass_checks_frame(passes: DataFrame, tickets: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    segs = growing(tickets.select(*SEGMENT).distinct().withColumn("__has_ticket", F.lit(True)))
    # The join has already brought the rows of one segment together; the conflict check reuses that.
    flagged = with_conflicts(with_copies(passes).join(segs, SEGMENT, "left"), SEGMENT)
    checks = {
        "no_ticket": F.col("__has_ticket").isNull(),
        "null_boarding_no": F.col("boarding_no").isNull(),
        "null_seat": F.col("seat_no").isNull(),
        "conflicting_segment": F.col("__conflict"),
    }
    return flagged, checks


def validate_boarding_passes(passes: DataFrame, tickets: DataFrame) -> DataFrame:
    flagged, checks = pass_checks_frame(passes, tickets)
    return check_counts(flagged, checks)


# Repeats per table ------------------------------------------------------------


def delivery_repeats(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Rows, distinct rows, exact repeats and keys with conflicting rows of one table.

    Rows are dealt out once, by their key, which serves both the count of copies and that of conflicts.
    """
    per_key = with_copies(df.repartition(tasks_for(df), *key)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("__distinct"), F.sum("copies").alias("__rows")
    )
    out = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("__distinct") >= 2, F.lit(1))).cast("bigint").alias("conflicting_keys"),
    )
    return out.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "conflicting_keys",
    )


def duplicate_delivery_report(flights: DataFrame, statuses: DataFrame, tickets: DataFrame, passes: DataFrame) -> DataFrame:
    parts = [
        delivery_repeats(flights, "flights", ["flight_id"]),
        delivery_repeats(statuses, "flight_statuses", ["flight_id", "updated_at"]),
        delivery_repeats(tickets, "ticket_flights", SEGMENT),
        delivery_repeats(passes, "boarding_passes", SEGMENT),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Orphans ---------------------------------------------------------------------


def tickets_without_flight(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Ticket segments whose flight_id is not in the schedule, with their revenue."""
    orphans = tickets.distinct().join(flights.select("flight_id").distinct(), "flight_id", "left_anti")
    return orphans.groupBy("flight_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("segments"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def passes_without_ticket(passes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Boarding passes whose (flight_id, ticket_no) has no ticket row."""
    orphans = passes.distinct().join(growing(tickets.select(*SEGMENT).distinct()), SEGMENT, "left_anti")
    return orphans.groupBy(*SEGMENT).agg(F.count(F.lit(1)).cast("bigint").alias("passes"))


def flights_with_unknown_codes(flights: DataFrame, airports: Dimension, aircrafts: Dimension) -> DataFrame:
    """Airport and aircraft codes used by flights but absent from the dimensions."""
    uses = (
        flights.select(F.lit("airport").alias("kind"), F.col("departure_airport").alias("code"), "flight_id")
        .unionByName(flights.select(F.lit("airport").alias("kind"), F.col("arrival_airport").alias("code"), "flight_id"))
        .unionByName(
            flights.where(F.col("aircraft_code").isNotNull()).select(
                F.lit("aircraft").alias("kind"), F.col("aircraft_code").alias("code"), "flight_id"
            )
        )
    )
    known = airports.df.select(F.lit("airport").alias("kind"), F.col("airport_code").alias("code")).unionByName(
        aircrafts.df.select(F.lit("aircraft").alias("kind"), F.col("aircraft_code").alias("code"))
    )
    unknown = uses.join(bounded_broadcast(known, rows=airports.rows + aircrafts.rows), ["kind", "code"], "left_anti")
    return unknown.groupBy("kind", "code").agg(F.count_distinct("flight_id").cast("bigint").alias("flights"))


# Reconciliations ---------------------------------------------------------------


def wide_ticket_reconciliation(raw_tickets: DataFrame, flights: DataFrame, wide_tickets: DataFrame) -> DataFrame:
    """Counts and amounts per departure month: raw tickets against the stored wide table."""
    months = flights.select(
        "flight_id", (F.year("scheduled_departure") * 100 + F.month("scheduled_departure")).cast("int").alias("__m")
    ).distinct()
    raw = raw_tickets.distinct().join(bounded_broadcast(months, bound_by=flights), "flight_id", "left")
    raw = raw.groupBy(F.coalesce(F.col("__m"), F.lit(197001)).alias("departure_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("raw_amount"),
    )
    wide = wide_tickets.groupBy("departure_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("wide_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("wide_amount"),
    )
    both = raw.join(wide, "departure_month", "full")
    return both.select(
        "departure_month",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("wide_rows", F.lit(0)).cast("bigint").alias("wide_rows"),
        F.coalesce("raw_amount", F.lit(0)).cast("decimal(38,2)").alias("raw_amount"),
        F.coalesce("wide_amount", F.lit(0)).cast("decimal(38,2)").alias("wide_amount"),
        (
            (F.coalesce("raw_rows", F.lit(0)) == F.coalesce("wide_rows", F.lit(0)))
            & (F.coalesce("raw_amount", F.lit(0)) == F.coalesce("wide_amount", F.lit(0)))
        ).alias("ok"),
    )


def _differs(a: Column, b: Column, rel: float) -> Column:
    a, b = a.cast("double"), b.cast("double")
    return F.abs(a - b) > F.lit(rel) * F.greatest(F.abs(a), F.abs(b), F.lit(1e-300))


def rollup_reconciliation(rollup: DataFrame, mart: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Keys where the stored rollup and the mart summed the same way disagree."""
    key = ["departure_date", "aircraft_code"]
    measures = ["ask", "revenue", "boarded_count", "rpk"]
    direct = mart.groupBy(*key).agg(*[F.sum(m).alias(f"m_{m}") for m in measures]).withColumn("__m", F.lit(True))
    stored = rollup.select(*key, *[F.col(m).alias(f"r_{m}") for m in measures]).withColumn("__r", F.lit(True))
    both = stored.join(direct, key, "full")
    diff = F.lit(False)
    for m in measures:
        diff = diff | _differs(F.col(f"r_{m}"), F.col(f"m_{m}"), rel)
    side = (
        F.when(F.col("__m").isNull(), F.lit("rollup_only"))
        .when(F.col("__r").isNull(), F.lit("mart_only"))
        .when(diff, F.lit("different"))
    )
    return both.select(*key, side.alias("side")).where(F.col("side").isNotNull())
