"""Bonus days and the credited-day ledger.

* Return bonus: the day after a long trip day, once per arrival recorded on it.
* Departure bonus: the trip-free day before an early start on a long trip day.
* Merged bonus: both on one employee-day, combined into one capped row.
* Ledger: work days, merged bonuses and the single bonuses a merge did not absorb.

Every rule looks only at one employee's neighbouring days and the arrivals of one date, so
all of them are evaluated in one keyed aggregation: each day row is exploded into itself, a
copy moved one day forward (return candidate) and one moved one day back (departure
candidate); these and the arrivals are unioned and grouped by (employee, date). Each group then holds its work day, its return
source, its departure source and its arrival count, and the bonus rows follow from those
with no self-join. The plan has two shuffles: the daily rollup and this grouping. Both are
keyed by (employee, date), so an account with many legs on every day still spreads evenly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.jalali import date_to_jalali, jalali_to_date, to_gregorian
from roadledger.operators.days import CREDIT
from roadledger.operators.legs import distance_band
from roadledger.operators.spans import Span
from roadledger.policy import DEFAULT, Policy

BONUS_COLUMNS = [
    "employee_id", "bonus_date", "source_date", "max_distance", "begin_min", "end_max",
    "cost_code_max", "itinerary", "credit", "band",
]
MERGED_COLUMNS = [
    "employee_id", "bonus_date", "max_distance", "begin_min", "end_max", "cost_code_max",
    "itinerary", "credit", "band",
]
LEDGER_COLUMNS = [
    "employee_id", "ledger_date", "kind", "max_distance", "begin_min", "end_max",
    "cost_code_max", "itinerary", "credit", "band",
]
_CARRIED = ["max_distance", "begin_min", "end_max", "cost_code_max", "itinerary"]
_DAY = ["work_date", *_CARRIED]
_DAY_TYPE = (
    "struct<work_date:string,max_distance:int,begin_min:int,end_max:int,"
    "cost_code_max:string,itinerary:string>"
)
_ROW_TYPE = (
    "array<struct<kind:string,max_distance:int,begin_min:int,end_max:int,"
    "cost_code_max:string,itinerary:string,credit:decimal(9,1)>>"
)
# The longest span of days a broadcast set of dates may cover (about 270 years).
MAX_BROADCAST_DAYS = 100_000


def _on_aggregate(aggregate_test: F.Column, key_test: F.Column) -> F.Column:
    """``aggregate_test AND key_test`` as one CASE expression.

    A plain conjunction is split and its test on the grouping key is pushed below the
    aggregation, which gives every consumer of the daily rollup a different subtree, so
    Spark can no longer reuse one shuffle for all of them. Tying the key test to an
    aggregate output keeps it above, and the rollup is computed once.
    """
    return F.when(aggregate_test, key_test).otherwise(F.lit(False))


def _lit(value: str) -> F.Column:
    return F.lit(value).cast(CREDIT)


def arrival_days(arrivals: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """(employee_id, arrival_day) of arrivals with a valid date.

    Repeated arrivals are kept, since each one pays the return bonus again; corrected mode
    counts one arrival per employee and day.
    """
    out = arrivals.select(
        "employee_id", jalali_to_date(F.col("arrived_date")).alias("arrival_day")
    ).where(F.col("arrival_day").isNotNull() & F.col("employee_id").isNotNull())
    return out.distinct() if policy.corrected else out


def day_events(
    days: DataFrame, arrivals: DataFrame, span: Span, policy: Policy = DEFAULT
) -> DataFrame:
    """One row per (employee, date) touched by the rules (in each month's ledger, if ``span`` is
    every month), with

    * ``work``: that date's day row, if the employee travelled;
    * ``ret``: the day row of the day before, when it can pay a return bonus on this date
      (at least the bonus distance, and the date is not end + 1);
    * ``dep``: the day row of the day after, when it can pay a departure bonus on this date
      (at least the bonus distance, an early start, and the day after the period start);
    * ``n_arrivals``: the arrivals recorded for this date.
    """
    arrived = arrival_days(arrivals, policy).withColumnRenamed("arrival_day", "day")
    # The last day row is dated end + 1, and its return bonus falls on the day after.
    start, end = span.period.start, span.period.end
    if start is not None:
        arrived = arrived.where(F.col("day") >= F.lit(to_gregorian(start)))
    if end is not None:
        arrived = arrived.where(F.col("day") <= F.date_add(F.lit(to_gregorian(end)), 2))
    return dated_events(days, arrived, span, policy)


def dated_events(
    days: DataFrame, arrived: DataFrame, span: Span, policy: Policy = DEFAULT
) -> DataFrame:
    """:func:`day_events` from arrivals that are already an employee and a ``day``.

    Both tables may have a column ``detail``. That of a day stays in its struct; ``arrival_detail``
    is the least one of the date's arrivals.
    """
    carried, day_type = _DAY, _DAY_TYPE
    if "detail" in days.columns:
        carried = [*_DAY, "detail"]
        day_type = f"{_DAY_TYPE[:-1]},detail:{days.schema['detail'].dataType.simpleString()}>"
    days = span.with_runs(days, 1, 1)
    attrs = F.struct(*[F.col(c) for c in carried]).cast(day_type)
    none = F.lit(None).cast(day_type)
    zero = F.lit(0).cast("long")
    long_day = F.col("max_distance") >= policy.bonus_distance
    ret_ok = long_day
    # The day after must not be end + 1, i.e. the day itself is not the end.
    not_last = span.not_last(F.col("day"))
    if not_last is not None:
        ret_ok = ret_ok & not_last
    dep_ok = (
        long_day & F.col("begin_min").isNotNull() & (F.col("begin_min") <= policy.early_start_hhmm)
    )
    after_first = span.after_first(F.col("day"))
    if after_first is not None:
        dep_ok = dep_ok & after_first

    def candidate(day, work, ret, dep):
        return F.struct(day.alias("day"), work.alias("work"), ret.alias("ret"), dep.alias("dep"))

    # Each day row yields its own work row and, when the rules allow, a return candidate on
    # the next date and a departure candidate on the previous one. Exploding them from one
    # projection keeps a single copy of the daily rollup in the plan, so its aggregation runs
    # once and no filter a consumer adds can reach one copy and not the others.
    candidates = F.array(
        candidate(F.col("day"), attrs, none, none),
        F.when(ret_ok, candidate(F.date_add("day", 1), none, attrs, none)),
        F.when(dep_ok, candidate(F.date_sub("day", 1), none, none, attrs)),
    )
    moved = days.select(
        "employee_id", *span.keys,
        F.explode(F.filter(candidates, lambda c: c.isNotNull())).alias("c"),
    ).select(
        "employee_id", *span.keys, F.col("c.day").alias("day"), F.col("c.work").alias("work"),
        F.col("c.ret").alias("ret"), F.col("c.dep").alias("dep"), zero.alias("arrivals"),
    )
    # The last day row is dated end + 1; it pays a return bonus on end + 2.
    arrived = span.with_runs(arrived, 2, 0).select(
        "employee_id", *span.keys, "day", none.alias("work"), none.alias("ret"),
        none.alias("dep"), F.lit(1).cast("long").alias("arrivals"),
        *[F.col(c).alias("arrival_detail") for c in arrived.columns if c == "detail"],
    )
    # Each of work, ret and dep has at most one non-null value per key, because day rows are
    # unique per (employee, day); max picks it.
    # Few rows share a key, so combining them before the shuffle would sort every task's rows to
    # little effect; they are dealt out first and sorted once.
    return _with_bonuses(
        moved.unionByName(arrived, allowMissingColumns=True)
        .repartition("employee_id", *span.keys, "day")
        .groupBy("employee_id", *span.keys, "day")
        .agg(
            F.max("work").alias("work"), F.max("ret").alias("ret"), F.max("dep").alias("dep"),
            F.sum("arrivals").alias("n_arrivals"),
            *[F.min(c).alias(c) for c in arrived.columns if c == "arrival_detail"],
        )
    )


def _with_bonuses(events: DataFrame) -> DataFrame:
    """Add which bonuses each event pays."""
    return (
        events.withColumn("has_return", F.col("ret").isNotNull() & (F.col("n_arrivals") > 0))
        .withColumn("has_departure", F.col("dep").isNotNull() & F.col("work").isNull())
        .withColumn("has_merge", F.col("has_return") & F.col("has_departure"))
    )


def reconsidered(
    events: DataFrame, change: Callable[[F.Column], F.Column], policy: Policy
) -> DataFrame:
    """The events as they would be if every day row were what ``change`` makes of its struct: NULL
    for a day that would earn nothing.

    A change may only take away: shorten a day, let it begin later or drop it. Days that gained
    something could pay bonuses for which the events hold no candidate. ``policy`` may have stricter
    limits than the one that the events were made with.
    """
    day = {source: change(F.col(source)) for source in ("work", "ret", "dep")}
    changed = events.withColumns(day)
    is_long = lambda source: F.col(f"{source}.max_distance") >= policy.bonus_distance
    early = F.col("dep.begin_min") <= policy.early_start_hhmm
    return _with_bonuses(changed.withColumns({
        "ret": F.when(is_long("ret"), F.col("ret")), "dep": F.when(is_long("dep") & early, F.col("dep")),
    }))


def _return_credit(source: str, policy: Policy) -> F.Column:
    return F.when(
        F.col(f"{source}.max_distance") >= policy.full_return_distance, _lit(policy.full_credit)
    ).otherwise(_lit(policy.half_credit))


# Rows repeated once per arrival are made in chunks of at most this many copies, so one
# employee-day with a huge number of arrivals never becomes one huge array in a task.
REPEAT_CHUNK = 1024


def _in_chunks(events: DataFrame) -> DataFrame:
    """One row per chunk of an event's arrival copies, with ``chunk`` and ``copies``.

    Every event gets at least chunk 0 (with zero copies when it has no arrivals), so rows
    that are not repeated are emitted once, on chunk 0.
    """
    n = F.col("n_arrivals").cast("long")
    last = F.floor((F.greatest(n, F.lit(1)) - 1) / F.lit(REPEAT_CHUNK)).cast("long")
    chunked = events.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    copies = F.least(F.lit(REPEAT_CHUNK).cast("long"), n - F.col("chunk") * REPEAT_CHUNK)
    return chunked.withColumn("copies", copies.cast("int"))


def _copies(events: DataFrame) -> DataFrame:
    """Each event repeated ``n_arrivals`` times."""
    return _in_chunks(events).withColumn(
        "copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    )


def _bonus_select(df: DataFrame, source: str, credit: F.Column, policy: Policy) -> DataFrame:
    return df.select(
        "employee_id",
        date_to_jalali(F.col("day")).alias("bonus_date"),
        F.col(f"{source}.work_date").alias("source_date"),
        *[F.col(f"{source}.{c}").alias(c) for c in _CARRIED],
        credit.alias("credit"),
        distance_band(F.col(f"{source}.max_distance"), policy).alias("band"),
        F.col("day").alias("bonus_day"),
    )


def return_bonus(events: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """One row per arrival on the day after a long trip day."""
    rows = _copies(events.where("has_return"))
    return _bonus_select(rows, "ret", _return_credit("ret", policy), policy)


def departure_bonus(events: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Half a day on the trip-free day before an early long trip day."""
    return _bonus_select(events.where("has_departure"), "dep", _lit(policy.half_credit), policy)


def merged_bonus(events: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """A departure and a return bonus on one employee-day as one capped row per return row.

    The departure's attributes win only when its distance is strictly greater; ties go to
    the return.
    """
    rows = _copies(events.where("has_merge"))
    departure_wins = F.col("dep.max_distance") > F.col("ret.max_distance")
    chosen = [
        F.when(departure_wins, F.col(f"dep.{c}")).otherwise(F.col(f"ret.{c}")).alias(c)
        for c in _CARRIED
    ]
    credit = F.least(_lit(policy.half_credit) + _return_credit("ret", policy), _lit(policy.credit_cap))
    out = rows.select(
        "employee_id", date_to_jalali(F.col("day")).alias("bonus_date"), *chosen,
        credit.cast(CREDIT).alias("credit"), F.col("day").alias("bonus_day"),
    )
    return out.withColumn("band", distance_band(F.col("max_distance"), policy)).select(
        *MERGED_COLUMNS, "bonus_day"
    )


def _ledger_row(kind: str, source: str, credit: F.Column) -> F.Column:
    fields = [F.lit(kind).alias("kind")]
    fields += [F.col(f"{source}.{c}").alias(c) for c in _CARRIED]
    fields += [credit.cast(CREDIT).alias("credit")]
    return F.struct(*fields)


def mission_ledger(
    events: DataFrame, span: Span, policy: Policy = DEFAULT, repeated: bool = True
) -> DataFrame:
    """All credited employee-days of the period, with their kind.

    A merged row replaces the two bonuses it was made from. As the report has always done,
    that removal matches on the date alone, so one employee's merge also removes other
    employees' single bonuses on that date; corrected mode matches employee and date.
    The report keeps every day from the start on with no upper bound (end + 1 and end + 2
    appear); corrected mode keeps only days inside the period.

    With ``repeated`` off, equal rows that several arrivals of a day make are one row, with their
    number in ``copies``.
    """
    counted = F.col("n_arrivals") >= 0
    from_first, to_last = span.from_first(F.col("day")), span.to_last(F.col("day"))
    if from_first is not None:
        events = events.where(_on_aggregate(counted, from_first))
    if policy.corrected and to_last is not None:
        events = events.where(_on_aggregate(counted, to_last))
    if policy.corrected:
        absorbed = F.col("has_merge")
    else:
        # The key is tied to ``has_merge`` so that the join's inferred NOT NULL test on it
        # stays above the grouping; pushed below, it would change one copy of the daily
        # rollup and stop Spark from reusing that rollup's shuffle here.
        merged_days = (
            events.where("has_merge")
            .select(*[F.when(F.col("has_merge"), F.col(c)).alias(c) for c in ("day", *span.keys)])
            .distinct()
            .withColumn("date_merged", F.lit(True))
        )
        if span.days is not None and span.days <= MAX_BROADCAST_DAYS:
            # Merged days lie within start .. end + 2: at most two rows more than days.
            merged_days = F.broadcast(merged_days)
        events = events.join(merged_days, ["day", *span.keys], "left")
        absorbed = F.coalesce(F.col("date_merged"), F.lit(False))

    ret_credit = _return_credit("ret", policy)
    merged_credit = F.least(_lit(policy.half_credit) + ret_credit, _lit(policy.credit_cap))
    departure_wins = F.col("dep.max_distance") > F.col("ret.max_distance")
    merged_struct = F.struct(
        F.lit("merged").alias("kind"),
        *[
            F.when(departure_wins, F.col(f"dep.{c}")).otherwise(F.col(f"ret.{c}")).alias(c)
            for c in _CARRIED
        ],
        merged_credit.cast(CREDIT).alias("credit"),
    )
    work_struct = _ledger_row("work", "work", _lit(policy.work_credit))
    dep_struct = _ledger_row("departure", "dep", _lit(policy.half_credit))
    ret_struct = _ledger_row("return", "ret", ret_credit)
    empty = F.array().cast(_ROW_TYPE)
    if repeated:
        events = _in_chunks(events)
        n, once = F.col("copies"), F.col("chunk") == 0
    else:
        n, once = F.lit(1), F.lit(True)

    def rows_if(cond: F.Column, rows: F.Column) -> F.Column:
        return F.when(cond, rows.cast(_ROW_TYPE)).otherwise(empty)

    rows = F.concat(
        rows_if(once & F.col("work").isNotNull(), F.array(work_struct)),
        rows_if(F.col("has_merge"), F.array_repeat(merged_struct, n)),
        rows_if(once & F.col("has_departure") & ~absorbed, F.array(dep_struct)),
        rows_if(F.col("has_return") & ~absorbed, F.array_repeat(ret_struct, n)),
    )
    exploded = events.select(
        "employee_id", "day", *span.keys, "n_arrivals", F.explode(rows).alias("r")
    )
    per_arrival = F.when(F.col("r.kind").isin("merged", "return"), F.col("n_arrivals")).otherwise(1)
    return exploded.select(
        "employee_id",
        date_to_jalali(F.col("day")).alias("ledger_date"),
        "r.kind",
        *[F.col(f"r.{c}").alias(c) for c in _CARRIED],
        "r.credit",
        distance_band(F.col("r.max_distance"), policy).alias("band"),
        "day",
        *span.keys,
        *([] if repeated else [per_arrival.cast("int").alias("copies")]),
    )
