"""Money: the pay sheet, what a change of rules owes, and what a change of rates costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.jalali import jalali_month
from roadledger.operators.rates import rate_of, rates_on, with_rates

DAYS = "decimal(20,1)"
AMOUNT = "decimal(30,1)"
BANDS = (1, 2, 4)
ITEM_COLUMNS = ["employee_id", "kind", "pay_date", "code", "days", "price", "reason"]


def pay_items(
    ledger: DataFrame, missions: DataFrame, employees: DataFrame, rates: DataFrame
) -> DataFrame:
    """What each known employee is paid for: credited days of the ledger and approved hand-entered
    missions, summed per day and code, with the ``price`` of a day.

    ``missions`` are valid, distinct rows. An item without a price has the ``reason``: no code, no
    rates yet on that day, or no rate for its code. A day claimed in both ways makes two items.
    """
    credited = ledger.select(
        "employee_id", F.lit("ledger").alias("kind"), "day", F.col("ledger_date").alias("pay_date"),
        F.col("band").alias("code"), F.col("credit").alias("days"),
    )
    claimed = missions.where("approve = 1").select(
        "employee_id", F.lit("manual").alias("kind"), F.col("start_day").alias("day"),
        F.col("start_date").alias("pay_date"), F.col("mis_code").alias("code"),
        F.col("mtime").alias("days"),
    )
    known = employees.select("employee_id").where("employee_id IS NOT NULL").distinct()
    items = (
        credited.unionByName(claimed).groupBy("employee_id", "kind", "day", "pay_date", "code")
        .agg(F.sum("days").cast(DAYS).alias("days"))
        .join(known, "employee_id", "left_semi")
    )
    price = rate_of(F.col("code"))
    reason = (
        F.when(price.isNotNull(), None)
        .when(F.col("code").isNull(), "no_code").when(F.col("rates").isNull(), "no_rates_yet")
        .otherwise("no_rate_for_code")
    )
    return with_rates(items, rates).select(
        "employee_id", "kind", "pay_date", "code", "days", price.alias("price"), reason.alias("reason")
    )


def pay_sheet(items: DataFrame) -> DataFrame:
    """Days and amount per employee and Jalali month; unpriced items count in ``unpriced_days``."""

    def days_if(condition: str, name: str) -> F.Column:
        return F.sum(F.when(F.expr(condition), F.col("days")).otherwise(0)).cast(DAYS).alias(name)

    return items.groupBy("employee_id", jalali_month(F.col("pay_date")).alias("jalali_month")).agg(
        days_if("kind = 'ledger'", "ledger_days"), days_if("kind = 'manual'", "manual_days"),
        days_if("price IS NULL", "unpriced_days"),
        F.coalesce(F.sum(F.col("days") * F.col("price")), F.lit(0)).cast(AMOUNT).alias("amount"),
    )


def backpay(paid: DataFrame, due: DataFrame, rates: DataFrame) -> DataFrame:
    """Employee-days whose credit differs between two ledgers, with the amount still owed.

    ``amount`` is what the ``due`` rows cost at the rates of their day less what the ``paid`` rows
    cost; it is NULL if any of them has no rate. Both ledgers may hold a day more than once.
    """
    rows = due.select("employee_id", "day", "ledger_date", "band", "credit", F.lit(1).alias("sign"))
    rows = rows.unionByName(paid.select(
        "employee_id", "day", "ledger_date", "band", "credit", F.lit(-1).alias("sign")
    ))
    credit_if = lambda test: F.sum(F.when(test, F.col("credit")).otherwise(0)).cast(DAYS)
    in_band = [F.col("band") == band for band in BANDS]
    # Bands become columns, so a day is one row when its rates are looked up.
    per_day = rows.groupBy("employee_id", "day", "ledger_date").agg(
        credit_if(F.col("sign") < 0).alias("paid_days"), credit_if(F.col("sign") > 0).alias("due_days"),
        *[F.sum(F.when(test, F.col("credit") * F.col("sign"))).alias(f"owed{band}")
          for band, test in zip(BANDS, in_band)],
    )
    changed = with_rates(per_day.where("paid_days != due_days"), rates)
    amount = F.lit(0).cast(AMOUNT)
    for band in BANDS:
        # NULL days mean no row in this band, which needs no rate.
        owed = F.col(f"owed{band}")
        amount = amount + F.when(owed.isNull(), 0).otherwise(owed * rate_of(F.lit(band)))
    return changed.select(
        "employee_id", "ledger_date", "paid_days", "due_days", amount.cast(AMOUNT).alias("amount")
    )


def rate_changes(ledger: DataFrame, rates: DataFrame, closing_day: F.Column) -> DataFrame:
    """Ledger rows whose rate on their day differs from the one in force on ``closing_day``.

    ``change`` is what paying at the closing rate would add. A missing rate differs from any rate.
    """
    kinds = ledger.groupBy("employee_id", "day", "ledger_date", "kind", "band", "credit").agg(
        F.count(F.lit(1)).alias("copies")
    )
    on_day = with_rates(kinds, rates).withColumnRenamed("rates", "day_rates")
    both = on_day.join(rates_on(rates, closing_day), "employee_id", "left")
    rows = both.select(
        "employee_id", "ledger_date", "kind", "band", "credit", "copies",
        rate_of(F.col("band"), "day_rates").alias("day_rate"), rate_of(F.col("band")).alias("closing_rate"),
    ).where(~F.col("day_rate").eqNullSafe(F.col("closing_rate")))
    change = F.col("credit") * (F.col("closing_rate") - F.col("day_rate"))
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "employee_id", "ledger_date", "kind", "band", "credit", "day_rate", "closing_rate",
        change.cast(AMOUNT).alias("change"),
    )
