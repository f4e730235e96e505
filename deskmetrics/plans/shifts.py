"""Which shift each moderator works, judged from the hours they pick tickets up,
and how much they handle within it.

Shift inference never pivots: the hour x moderator matrix is kept in long form
(one row per cell), membership is a grouped count per (window, moderator), and
labels are joined back per moderator. All heavy steps aggregate the tickets
first (per moderator, date and hour), so the hot moderator's rows are combined
map-side before any shuffle; joins then meet tables the size of the roster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.config import DEFAULT, DeskConfig
from deskmetrics.functions import date_of, hour_of, micros_between, micros_to_minutes, round_half_up
from deskmetrics.plans import counts
from deskmetrics.plans.counts import DeskCounts, TicketSource



def _window_of(hour: Column, config: DeskConfig) -> Column:
    expr = None
    for w in config.shifts:
        cond = hour.between(w.first_hour, w.last_hour)
        expr = F.when(cond, F.lit(w.label)) if expr is None else expr.when(cond, F.lit(w.label))
    return expr


def _window_bound(label: Column, config: DeskConfig, first: bool) -> Column:
    expr = None
    for w in config.shifts:
        v = F.lit(w.first_hour if first else w.last_hour)
        expr = F.when(label == w.label, v) if expr is None else expr.when(label == w.label, v)
    return expr


def _in_working_hours(ts: str, config: DeskConfig) -> Column:
    return F.hour(ts).between(config.first_working_hour, config.last_working_hour)


def moderator_hourly_rate(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Typical tickets a moderator starts in a working hour: the daily counts
    of that (moderator, hour), averaged over the dates present and rounded
    half away from zero. A NULL moderator is a group of its own."""
    per_day = (
        tickets.where(_in_working_hours("start_time", config))
        .groupBy("moderator", hour_of("start_time").alias("hour_of_start"), date_of("start_time").alias("d"))
        .agg(F.count("*").alias("n"))
    )
    return per_day.groupBy("moderator", "hour_of_start").agg(
        round_half_up(F.avg("n")).alias("avg_num_of_made_req")
    )


def activity_matrix(rates: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Long form of the hour x moderator grid of typical output.

    Hours are those in which some non-NULL moderator has a rate; every such
    moderator gets a cell for every such hour, 0 where they never worked it.
    """
    r = rates.where(F.col("moderator").isNotNull())
    hours = r.select("hour_of_start").distinct()
    grid = (
        r.select("moderator")
        .distinct()
        .select(
            "moderator",
            F.explode(
                F.sequence(F.lit(config.first_working_hour), F.lit(config.last_working_hour)).cast("array<bigint>")
            ).alias("hour_of_start"),
        )
        .join(hours, "hour_of_start", "left_semi")
    )
    return grid.join(r, ["hour_of_start", "moderator"], "left").select(
        "hour_of_start",
        "moderator",
        F.coalesce("avg_num_of_made_req", F.lit(0.0)).alias("avg_num_of_made_req"),
    )


def _worked_hours(starts: TicketSource, keys: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys`` and moderator, the hours they picked tickets up in:
    bit ``h`` of ``hours`` stands for hour ``h``."""
    if isinstance(starts, DeskCounts):
        starts = starts.pickups
    else:
        starts = starts.select(*keys, "moderator", F.hour("start_time").alias("hour"))
    bit = F.expr("shiftleft(1, CAST(hour AS INT))")
    return starts.groupBy(*keys, "moderator").agg(F.coalesce(F.bit_or(bit), F.lit(0)).alias("hours"))


def _memberships(starts: TicketSource, config: DeskConfig, keys: Sequence[str] = ()) -> DataFrame:
    """Every group of ``keys`` and moderator with ``windows``, the labels of the
    shift windows they are a member of (see ``shift_members``).

    The roster's hours are one row per moderator, found in one scan; the hours
    that anyone staffed are folded from those rows.
    """
    worked = _worked_hours(starts, keys)
    anyone = F.coalesce(F.bit_or(F.when(F.col("moderator").isNotNull(), F.col("hours"))), F.lit(0)).alias("staffed")
    if keys:
        worked = worked.join(worked.groupBy(*keys).agg(anyone), list(keys))
    else:
        worked = worked.withColumn("staffed", worked.select(anyone).scalar())
    windows = []
    for w in config.shifts:
        in_window = F.lit(sum(1 << h for h in w.hours))
        own = F.bit_count(F.col("hours").bitwiseAND(in_window))
        staffed = F.bit_count(F.col("staffed").bitwiseAND(in_window))
        windows.append(F.when((own >= 1) & (staffed - own <= config.max_idle_shift_hours), F.lit(w.label)))
    member = F.when(F.col("moderator").isNotNull(), F.array_compact(F.array(*windows)))
    return worked.select(*keys, "moderator", F.coalesce(member, F.array().cast("array<string>")).alias("windows"))


def shift_members(starts: TicketSource, config: DeskConfig = DEFAULT, keys: Sequence[str] = ()) -> DataFrame:
    """Members of each shift window, optionally within groups of ``keys``.

    ``starts`` has ``keys``, ``moderator`` and ``start_time``. For window W,
    H counts W's hours in which some non-NULL moderator started a ticket and
    a counts those in which this moderator did; members have ``a >= 1`` and
    ``H - a <= config.max_idle_shift_hours``. H is counted, never assumed.
    """
    return _memberships(starts, config, keys).select(*keys, F.explode("windows").alias("shift_window"), "moderator")


def _label(config: DeskConfig) -> Column:
    count = F.size("windows")
    return (
        F.when(count > 1, F.lit(config.both_shifts_label))
        .when(count == 1, F.get("windows", F.lit(0)))
        .otherwise(F.lit(config.no_shift_label))
    )


def shift_assignment(tickets: TicketSource, config: DeskConfig = DEFAULT) -> DataFrame:
    """One row per distinct moderator value (NULL included): its shift label,
    ``'in both'``, a window label, or ``'Not found'``. The label holds for all
    of the moderator's tickets whatever their hour. Tickets are read once."""
    return _memberships(tickets, config).select("moderator", _label(config).alias("shift"))


def label_tickets(tickets: DataFrame, assignment: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Every ticket row with its moderator's shift label.

    The label table has one row per moderator; the join is left to adaptive
    execution, which broadcasts it when small and splits the hot moderator's
    partition otherwise.
    """
    return tickets.join(assignment, "moderator", "left").select(
        *tickets.columns, F.coalesce("shift", F.lit(config.no_shift_label)).alias("shift")
    )


def shift_activity_matrix(matrix: DataFrame, members: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Matrix cells of each window's hours for that window's members."""
    return (
        matrix.join(members, "moderator")
        .where(
            F.col("hour_of_start").between(
                _window_bound(F.col("shift_window"), config, True),
                _window_bound(F.col("shift_window"), config, False),
            )
        )
        .select("shift_window", "hour_of_start", "moderator", "avg_num_of_made_req")
    )


def activity_matrix_margins(shift_matrix: DataFrame) -> DataFrame:
    """Per window and member: the summed and mean typical hourly output over
    the window's active hours, zero cells included."""
    return shift_matrix.groupBy("shift_window", "moderator").agg(
        F.sum("avg_num_of_made_req").alias("sum_per_day"),
        F.avg("avg_num_of_made_req").alias("avg_per_day"),
    )


def dual_shift_hours(tickets: DataFrame, assignment: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """For moderators in both shifts: distinct start hours per working day,
    summarised as mean, discrete 75th percentile and maximum. It tells
    rotating shifts (about one shift a day) from double shifts."""
    both = assignment.where(F.col("shift") == config.both_shifts_label).select("moderator")
    daily = (
        tickets.groupBy("moderator", date_of("start_time").alias("d"))
        .agg(F.count_distinct(F.hour("start_time")).alias("c"))
        .join(both, "moderator", "left_semi")
    )
    return daily.groupBy("moderator").agg(
        F.avg("c").alias("avg_count"),
        F.expr("percentile_disc(0.75) WITHIN GROUP (ORDER BY c)").cast("bigint").alias("qrtl3"),
        F.max("c").cast("bigint").alias("max_count"),
    )


def _single_shift(assignment: DataFrame, config: DeskConfig) -> DataFrame:
    return assignment.where(F.col("shift").isin(*[w.label for w in config.shifts])).select(
        "moderator", "shift"
    )


def _window_cells(tickets: TicketSource, single: DataFrame, config: DeskConfig) -> DataFrame:
    """(moderator, shift, date, hour, n) for tickets started inside the
    moderator's own window; n is always at least 1."""
    cells = (
        counts.pickups(tickets, "moderator", "date", "hour")
        .where(F.col("moderator").isNotNull() & F.col("date").isNotNull())
        .toDF("moderator", "work_date", "hour_of_start", "n")
    )
    return cells.join(single, "moderator").where(
        F.col("hour_of_start").between(
            _window_bound(F.col("shift"), config, True), _window_bound(F.col("shift"), config, False)
        )
    )


def shift_hour_grid(tickets: DataFrame, assignment: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Eight rows per (single-shift moderator, date they started anything),
    one per hour of their window, as the report builds them: where they
    started tickets, the moderator and count; otherwise a NULL moderator and
    0. Days worked only outside the window, and the NULL date, give eight
    zero rows."""
    single = _single_shift(assignment, config)
    days = tickets.select("moderator", date_of("start_time").alias("work_date")).distinct().join(single, "moderator")
    grid = days.select(
        "shift",
        "moderator",
        "work_date",
        F.explode(
            F.sequence(
                _window_bound(F.col("shift"), config, True), _window_bound(F.col("shift"), config, False)
            ).cast("array<bigint>")
        ).alias("hour_of_start"),
    )
    cells = _window_cells(tickets, single, config).select(
        "moderator", "work_date", "hour_of_start", "n"
    )
    return grid.join(cells, ["moderator", "work_date", "hour_of_start"], "left").select(
        "shift",
        "hour_of_start",
        "work_date",
        F.when(F.col("n").isNotNull(), F.col("moderator")).alias("moderator"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("num_of_made_req"),
    )


def shift_throughput(tickets: TicketSource, assignment: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Daily and hourly output of single-shift moderators inside their window.

    Only (date, hour) cells with tickets count, as in the report: the mean
    daily total runs over dates with any cell, and each hour's rounded mean
    over the dates it was active. See ``shift_throughput_idle_hours`` for the
    variant that counts idle hours as zero.
    """
    cells = _window_cells(tickets, _single_shift(assignment, config), config)
    per_day = cells.groupBy("moderator", "work_date").agg(F.sum("n").alias("day_total")).groupBy("moderator").agg(
        F.avg("day_total").alias("avg_req_per_day_as_avg_by_date")
    )
    per_hour = cells.groupBy("moderator", "hour_of_start").agg(round_half_up(F.avg("n")).alias("r")).groupBy(
        "moderator"
    ).agg(F.sum("r").alias("tot_per_day_as_sum_per_hour"), F.avg("r").alias("avg_per_hour"))
    return per_day.join(per_hour, "moderator").select(
        "moderator", "avg_req_per_day_as_avg_by_date", "tot_per_day_as_sum_per_hour", "avg_per_hour"
    )


def shift_throughput_idle_hours(tickets: DataFrame, assignment: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Single-shift throughput over every worked date and every window hour,
    an hour without tickets counting 0.

    Rather than materialising the zero cells, the means divide in-window sums
    by the number of worked dates D: each hour's mean is ``sum_h / D`` and an
    hour never worked contributes round(0) = 0 to the total.
    """
    single = _single_shift(assignment, config)
    worked = (
        tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull())
        .select("moderator", date_of("start_time").alias("work_date"))
        .distinct()
        .groupBy("moderator")
        .agg(F.count("*").alias("worked_days"))
        .join(single, "moderator")
    )
    per_hour = _window_cells(tickets, single, config).groupBy("moderator", "hour_of_start").agg(
        F.sum("n").alias("hour_total")
    )
    hours_per_window = (
        _window_bound(F.col("shift"), config, False) - _window_bound(F.col("shift"), config, True) + 1
    ).cast("double")
    joined = worked.join(per_hour, "moderator", "left")
    return joined.groupBy("moderator", "shift", "worked_days").agg(
        F.coalesce(F.sum("hour_total"), F.lit(0)).alias("window_total"),
        F.coalesce(F.sum(round_half_up(F.col("hour_total") / F.col("worked_days"))), F.lit(0.0)).alias(
            "tot_per_day_as_sum_per_hour"
        ),
    ).select(
        "moderator",
        (F.col("window_total") / F.col("worked_days")).alias("avg_req_per_day_as_avg_by_date"),
        "tot_per_day_as_sum_per_hour",
        (F.col("tot_per_day_as_sum_per_hour") / hours_per_window).alias("avg_per_hour"),
    )


def weekly_shift_assignment(tickets: DataFrame, config: DeskConfig = DEFAULT) -> DataFrame:
    """Shift labels inferred separately for each Monday-based week of
    ``start_time``, to see who changes shift over the month."""
    starts = tickets.where(F.col("moderator").isNotNull() & F.col("start_time").isNotNull()).select(
        "moderator",
        "start_time",
        F.date_sub(date_of("start_time"), F.weekday(date_of("start_time"))).alias("week_start"),
    )
    return _memberships(starts, config, ["week_start"]).select("week_start", "moderator", _label(config).alias("shift"))


MICROS_PER_HOUR = 3_600_000_000


def moderator_utilisation(tickets: DataFrame) -> DataFrame:
    """Per (moderator, clock hour) in which the moderator handled anything:
    the handled minutes that fall inside that hour, the tickets that overlap
    it and ``utilisation`` = handled minutes / 60. Overlapping tickets add up,
    so a moderator working two tickets at once can exceed 1.

    Only rows with a moderator, a start and a finish after the start count.
    Each ticket is split over the clock hours its handling spans (in exact
    microseconds from the epoch, so hour edges do not depend on the session
    time zone); the per-hour sums then combine map-side, so a moderator with
    a third of all tickets is spread over all tasks.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    hour = F.lit(MICROS_PER_HOUR)
    handled = tickets.where(
        F.col("moderator").isNotNull() & (F.col("finish_time") > F.col("start_time"))
    ).select(
        "moderator",
        micros_between(epoch, "start_time").alias("s"),
        micros_between(epoch, "finish_time").alias("f"),
    )
    first_hour = F.col("s") - F.pmod("s", hour)
    last_hour = (F.col("f") - 1) - F.pmod(F.col("f") - 1, hour)
    pieces = handled.select(
        "moderator", "s", "f", F.explode(F.sequence(first_hour, last_hour, hour)).alias("h")
    ).select(
        "moderator",
        "h",
        (F.least(F.col("f"), F.col("h") + hour) - F.greatest(F.col("s"), F.col("h"))).alias("us"),
    )
    return (
        pieces.groupBy("moderator", "h")
        .agg(F.sum("us").alias("us"), F.count("*").alias("tickets"))
        .select(
            "moderator",
            F.timestamp_add("MICROSECOND", F.col("h"), epoch).alias("hour_start"),
            "tickets",
            micros_to_minutes("us").alias("handled_minutes"),
            (F.col("us") / hour.cast("double")).alias("utilisation"),
        )
    )
