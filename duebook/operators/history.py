"""What was outstanding at each month's end, worked out from the versions of bookings.

A booking's balance changes only in months in which it has a new version.  So
versions become dated changes, and balances are sums of changes; no booking is
repeated for every month that it stays open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import zero
from duebook.functions.recode import is_active
from duebook.operators.audits import bucket_from_days
from duebook.operators.bookings import current_bookings
from duebook.settings import UNKNOWN_BUCKET, ReceivablesSettings

MONEY = "decimal(18,2)"
FUTURE = "Future CO"


def balance_changes(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """One row per booking and month in which it changed: its balance and checkout then, and those before.

    ``balance`` is 0 for a cancelled booking; ``balance_before`` is NULL in a booking's first month.
    """
    dated = stay.withColumn("month", F.trunc("updated_at", "month"))
    active = is_active("status", settings.excluded_statuses)
    states = current_bookings(dated, by=("month",), checkout=F.col("checkout")).select(
        "booking_id", "month", "checkout", F.when(active, F.col("outstanding")).otherwise(zero()).alias("balance"),
        (~active).alias("cancelled"),
    )
    earlier = Window.partitionBy("booking_id").orderBy("month")
    return states.withColumns(
        {"balance_before": F.lag("balance").over(earlier), "checkout_before": F.lag("checkout").over(earlier)}
    )


def outstanding_movement(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Each month's opening and closing balance, and what changed it: new bookings, cancellations and revisions."""
    changes = balance_changes(stay, settings)
    first = F.col("balance_before").isNull()
    change = F.col("balance") - F.col("balance_before")

    def total(condition: Column, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast(MONEY)

    months = changes.groupBy("month").agg(
        total(first, F.col("balance")).alias("new_bookings"),
        total(~first & F.col("cancelled"), change).alias("cancelled"),
        total(~first & ~F.col("cancelled"), change).alias("revised"),
    )
    moved = F.col("new_bookings") + F.col("cancelled") + F.col("revised")
    # One row for each calendar month.
    closing = F.sum(moved).over(Window.orderBy("month"))
    return months.withColumn("closing", closing.cast(MONEY)).select(
        "month", (F.col("closing") - moved).cast(MONEY).alias("opening"), "new_bookings", "cancelled", "revised", "closing"
    )


def ageing_history(stay: DataFrame, settings: ReceivablesSettings) -> DataFrame:
    """Outstanding and number of unpaid bookings by age at each month's end, with all buckets in every month.

    Changes are first summed by month and checkout date.  That leaves as many
    rows as there are dates, and only these are carried on to later months.
    """
    changes = balance_changes(stay, settings)
    after = F.struct("checkout", F.col("balance").alias("amount"), (F.col("balance") != 0).cast("long").alias("n"))
    before = F.struct(
        F.col("checkout_before").alias("checkout"), (-F.col("balance_before")).cast(MONEY).alias("amount"),
        (-(F.col("balance_before") != 0).cast("long")).alias("n"),
    )
    moves = changes.select("month", F.inline(F.array_compact(F.array(after, F.when(F.col("balance_before").isNotNull(), before)))))
    dated = moves.groupBy("month", "checkout").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    months = [r["month"] for r in stay.filter("booking_id IS NOT NULL").select(F.trunc("updated_at", "month").alias("month")).distinct().collect()]
    labels = [*settings.stay_ageing_labels, FUTURE, UNKNOWN_BUCKET]
    spark = stay.sparkSession
    grid = spark.createDataFrame([(m, label) for m in months for label in labels], "month date, bucket string")
    later = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m >= F.col("month"))
    carried = dated.select(F.explode(later).alias("at"), "checkout", "amount", "n")
    age = F.datediff(F.last_day("at"), "checkout")
    bucket = F.when(age.isNull(), UNKNOWN_BUCKET).when(age < 0, FUTURE).otherwise(bucket_from_days(age, settings.stay_ageing_labels))
    sums = carried.groupBy(F.col("at").alias("month"), bucket.alias("bucket")).agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    return grid.join(sums, ["month", "bucket"], "left").select(
        "month", "bucket", F.coalesce("n", F.lit(0)).cast("long").alias("bookings"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("outstanding"),
    )
