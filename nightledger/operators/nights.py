"""Night-level availability tracking per listing, within and across snapshots.

Calendar rows that share a snapshot, listing and date are one *night*. A night is open if any of
its rows is open, and its price is the lowest positive price among the open rows.

Nights are packed into one row per listing and month, with bit ``d`` of a bitmask representing day
``d``. Packing happens before the shuffle, so about thirty times fewer rows are shuffled, rows are
deduplicated in the process, and comparing two months of nights is one bitwise operation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    datediff,
    dayofmonth,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from nightledger.functions.dates import month_start, calendar_months_between, next_month
from nightledger.functions.money import cents_to_double
from nightledger.operators.calendar import (
    asking_price_cents,
    filter_identified_rows,
    is_open,
)
from nightledger.operators.scaling import repartition_for_aggregation
from nightledger.operators.snapshots import previous_snapshot_column, union_snapshots
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS

NIGHT_KEYS = ["city", "listing_id", "date"]
LISTING_MONTH_KEYS = ["city", "listing_id", "stay_month"]


def with_stay_month_and_day(calendar: DataFrame) -> DataFrame:
    """Keep the rows that identify a night, and derive ``stay_month`` and ``day`` from the date."""
    return filter_identified_rows(calendar).withColumns(
        {"stay_month": month_start("date"), "day": dayofmonth("date")}
    )


def aggregate_per_day(agg_func: str, value_col: str) -> Column:
    """Return an array of 31 aggregates of ``value_col``, one for each day of the month."""
    day_exprs = ", ".join(
        f"{agg_func}(if(day = {day}, {value_col}, NULL))" for day in range(1, 32)
    )
    return expr(f"array({day_exprs})")


def listing_months(
    calendar: DataFrame, with_prices: bool = False, extras: Sequence[Column] = ()
) -> DataFrame:
    """Build ``open_days`` and ``booked_days`` bitmasks per snapshot, listing and stay month.

    ``with_prices`` adds ``prices``, the 31 nightly prices in cents, and the ``priced_days`` bitmask.
    ``extras`` are additional aggregates over the month's calendar rows.
    """
    rows = with_stay_month_and_day(calendar).withColumns(
        {"bit": expr("shiftleft(1L, day)"), "is_open": is_open()}
    )
    aggregates = [
        expr("bit_or(if(is_open, bit, 0))").alias("open_days"),
        expr("bit_or(bit) & ~bit_or(if(is_open, bit, 0))").alias("booked_days"),
        *extras,
    ]
    if with_prices:
        rows = _with_positive_cents(rows)
        aggregates += [
            expr("bit_or(if(cents IS NULL, 0, bit))").alias("priced_days"),
            aggregate_per_day("min", "cents").alias("prices"),
        ]
    return rows.groupBy(*LISTING_KEYS, "stay_month").agg(*aggregates)


def count_days(mask: str) -> Column:
    """Return an aggregate that counts the nights set in ``mask``, a SQL bitmask expression."""
    return expr(f"sum(bit_count({mask}))")


def weekday_mask(weekday: int) -> str:
    """Return the SQL bitmask of the days in ``stay_month`` that fall on ``weekday`` (Monday = 0)."""
    weekly_mask = sum(1 << day for day in range(1, 32, 7))
    return f"shiftleft({weekly_mask}L, pmod({weekday} - weekday(stay_month), 7))"


def unpack_days(months: DataFrame, mask: str) -> DataFrame:
    """Explode to one row per night set in ``mask``, adding ``day`` and ``date``."""
    return (
        months.where(f"({mask}) != 0")
        .withColumn("day", expr("explode(sequence(1, 31))"))
        .where(has_day(mask))
        .withColumn("date", expr("date_add(stay_month, day - 1)"))
    )


def has_day(mask: str) -> Column:
    """Return whether the bit for an unpacked night's ``day`` is set in ``mask``."""
    return expr(f"bit_get({mask}, day) = 1")


def snapshot_history_window() -> WindowSpec:
    """Return a window per listing and stay month, ordered by snapshot (at most one per month)."""
    return Window.partitionBy(*LISTING_MONTH_KEYS).orderBy("snapshot")


def with_earlier_observations(months: DataFrame) -> DataFrame:
    """Add ``earlier``: the snapshot and bitmasks of all earlier observations, newest first."""
    prior_window = snapshot_history_window().rowsBetween(Window.unboundedPreceding, -1)
    observations = collect_list(struct("snapshot", "open_days", "booked_days")).over(
        prior_window
    )
    return months.withColumn("earlier", sort_array(observations, asc=False))


def with_adjacent_days(months: DataFrame) -> DataFrame:
    """Add bitmasks of days whose previous or next day is open or booked, across month boundaries."""
    month_window = Window.partitionBy(*LISTING_KEYS).orderBy("stay_month")
    has_prev_month = next_month(lag("stay_month").over(month_window)) == col(
        "stay_month"
    )
    has_next_month = lead("stay_month").over(month_window) == next_month("stay_month")
    last_day = "dayofmonth(last_day(stay_month))"
    adjacent_masks = {}
    for state in ("open", "booked"):
        prev_day_set = lag(expr(f"bit_get({state}_days, {last_day}) = 1")).over(
            month_window
        )
        next_day_set = lead(expr(f"bit_get({state}_days, 1) = 1")).over(month_window)
        prev_carry = when(
            has_prev_month & prev_day_set, expr("shiftleft(1L, 1)")
        ).otherwise(0)
        next_carry = when(
            has_next_month & next_day_set, expr(f"shiftleft(1L, {last_day})")
        ).otherwise(0)
        adjacent_masks[f"{state}_before"] = shiftleft(f"{state}_days", 1).bitwiseOR(
            prev_carry
        )
        adjacent_masks[f"{state}_after"] = shiftright(f"{state}_days", 1).bitwiseOR(
            next_carry
        )
    return months.withColumns(adjacent_masks)


def find_booked_runs(calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive booked nights, the closest proxy for stays in calendar data.

    A run is ``enclosed`` if it has an open night on both sides, so its true length is known.
    """
    months = with_adjacent_days(listing_months(calendar))
    run_boundaries = unpack_days(
        months, "booked_days & ~(booked_before & booked_after)"
    )
    date_window = Window.partitionBy(*LISTING_KEYS).orderBy("date")

    def value_at_run_end(value: Column) -> Column:
        return when(has_day("booked_after"), lead(value).over(date_window)).otherwise(
            value
        )

    runs = run_boundaries.withColumns(
        {
            "last_date": value_at_run_end(col("date")),
            "enclosed": has_day("open_before")
            & value_at_run_end(has_day("open_after")),
        }
    )
    return runs.where(~has_day("booked_before")).select(
        *LISTING_KEYS,
        col("date").alias("first_date"),
        "last_date",
        (datediff("last_date", "date") + 1).cast("bigint").alias("nights"),
        "enclosed",
    )


def night_transitions(calendar: DataFrame) -> DataFrame:
    """Count new bookings and cancellations per stay month between a city's consecutive snapshots."""
    history_window = snapshot_history_window()
    with_previous = listing_months(calendar).withColumns(
        {
            "previous_snapshot": lag("snapshot").over(history_window),
            "was_open": lag("open_days").over(history_window),
            "was_booked": lag("booked_days").over(history_window),
        }
    )
    transitions = with_previous.groupBy(
        *SNAPSHOT_KEYS, "previous_snapshot", "stay_month"
    ).agg(
        count_days("was_open & booked_days").alias("newly_booked"),
        count_days("was_booked & open_days").alias("released"),
        count_days("was_open & open_days").alias("still_open"),
        count_days("was_booked & booked_days").alias("still_booked"),
    )
    return (
        transitions.withColumn(
            "consecutive", col("previous_snapshot") == previous_snapshot_column()
        )
        .where(
            "consecutive AND newly_booked + released + still_open + still_booked > 0"
        )
        .drop("consecutive")
    )


def booking_rates_by_lead(transitions: DataFrame) -> DataFrame:
    """Compute one-month booking and release rates by lead time in months.

    Only :func:`night_transitions` between snapshots in consecutive months are included.
    """
    open_nights = F.sum(col("newly_booked") + col("still_open"))
    booked_nights = F.sum(col("released") + col("still_booked"))
    return (
        transitions.where(col("snapshot") == next_month("previous_snapshot"))
        .groupBy(
            "city",
            calendar_months_between("previous_snapshot", "stay_month").alias(
                "lead_months"
            ),
        )
        .agg(
            open_nights.alias("open_nights"),
            try_divide(F.sum("newly_booked"), open_nights).alias("booking_rate"),
            booked_nights.alias("booked_nights"),
            try_divide(F.sum("released"), booked_nights).alias("release_rate"),
        )
    )


def booking_events(months: DataFrame) -> DataFrame:
    """Emit a ``booked`` or ``released`` event for each night that changed since last observed.

    ``months`` is the output of :func:`listing_months`; any extra columns are passed through.
    """
    last_state_sql = """
        aggregate(
            earlier,
            struct(0L AS open_days, 0L AS booked_days),
            (known, older) -> struct(
                known.open_days | (older.open_days & ~known.booked_days) AS open_days,
                known.booked_days | (older.booked_days & ~known.open_days) AS booked_days))
    """
    last_seen_sql = "filter(earlier, e -> bit_get(e.open_days | e.booked_days, day) = 1)[0].snapshot"
    with_previous = with_earlier_observations(months).withColumn(
        "was", expr(last_state_sql)
    )
    changed_nights = unpack_days(
        with_previous, "(was.open_days & booked_days) | (was.booked_days & open_days)"
    )
    base_cols = [*LISTING_KEYS, "stay_month", "open_days", "booked_days"]
    return changed_nights.select(
        *NIGHT_KEYS,
        "snapshot",
        expr(last_seen_sql).alias("previous_snapshot"),
        when(has_day("booked_days"), "booked").otherwise("released").alias("event"),
        *(name for name in months.columns if name not in base_cols),
    )


def estimate_revenue(calendar: DataFrame) -> DataFrame:
    """Estimate monthly revenue per listing from nights that were once open and ended up booked.

    Each night is valued at its last asking price.
    """
    month_window = Window.partitionBy(*LISTING_MONTH_KEYS)
    later_window = month_window.orderBy(desc("snapshot")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def exclude_superseded(mask: str, superseded_by: str) -> Column:
        superseded = coalesce(bit_or(expr(superseded_by)).over(later_window), lit(0))
        return col(mask).bitwiseAND(bitwise_not(superseded))

    observations = listing_months(calendar, with_prices=True).withColumns(
        {
            "ended_booked": exclude_superseded(
                "booked_days", "open_days | booked_days"
            ),
            "last_priced": exclude_superseded("priced_days", "priced_days"),
        }
    )
    sold_mask = (
        bit_or("ended_booked")
        .over(month_window)
        .bitwiseAND(bit_or("open_days").over(month_window))
    )
    revenue_cents_sql = """
        aggregate(
            filter(prices, (cents, place) -> bit_get(sold & last_priced, place + 1) = 1),
            0D,
            (total, cents) -> total + cents)
    """
    return (
        observations.withColumn("sold", sold_mask)
        .where("sold != 0")
        .groupBy(*LISTING_MONTH_KEYS)
        .agg(
            F.max(bit_count("sold")).cast("bigint").alias("sold_nights"),
            count_days("sold & last_priced").alias("priced_nights"),
            cents_to_double(F.sum(expr(revenue_cents_sql))).alias("revenue"),
        )
        .withColumn("average_rate", try_divide("revenue", "priced_nights"))
    )


def night_states(calendar: DataFrame) -> DataFrame:
    """Aggregate each night across all snapshots into a state that can be merged incrementally.

    Nights stay packed into months until after the shuffle that colocates each listing's rows.
    """
    months = repartition_for_aggregation(
        listing_months(calendar, with_prices=True), "city", "listing_id"
    )
    snapshot = col("snapshot")
    cents = expr("prices[day - 1]")
    return _aggregate_states(
        unpack_days(months, "open_days | booked_days").select(
            *NIGHT_KEYS,
            snapshot.alias("first_snapshot"),
            snapshot.alias("last_snapshot"),
            when(has_day("open_days"), snapshot).alias("last_open_snapshot"),
            when(cents.isNotNull(), snapshot).alias("last_priced_snapshot"),
            cents.alias("last_cents"),
        )
    )


def merge_night_states(*states: DataFrame) -> DataFrame:
    """Merge states into one row per night. The merge is order-independent and idempotent."""
    # Each state table has one row per night, so map-side aggregation would not reduce the shuffle.
    return _aggregate_states(
        repartition_for_aggregation(union_snapshots(*states), "city", "listing_id")
    )


def _aggregate_states(states: DataFrame) -> DataFrame:
    # Prefer the latest price, then the lowest. Ranking by a struct would force a sort of all rows.
    price_priority = expr("unix_date(last_priced_snapshot) * 1e18BD - last_cents")
    return (
        states.groupBy(*NIGHT_KEYS)
        .agg(
            F.min("first_snapshot").alias("first_snapshot"),
            F.max("last_snapshot").alias("last_snapshot"),
            F.max("last_open_snapshot").alias("last_open_snapshot"),
            F.max("last_priced_snapshot").alias("last_priced_snapshot"),
            max_by("last_cents", price_priority).alias("last_cents"),
        )
        .withColumn("stay_month", month_start("date"))
    )


def latest_night_state(states: DataFrame) -> DataFrame:
    """Return the current calendar: each night's last known state and last asking price."""
    return states.select(
        *NIGHT_KEYS,
        "first_snapshot",
        "last_snapshot",
        col("last_open_snapshot").eqNullSafe(col("last_snapshot")).alias("is_open"),
        cents_to_double("last_cents").alias("last_price"),
    )


def _with_positive_cents(df: DataFrame) -> DataFrame:
    priced = df.withColumn("cents", asking_price_cents())
    return priced.withColumn("cents", expr("if(cents > 0, cents, NULL)"))
