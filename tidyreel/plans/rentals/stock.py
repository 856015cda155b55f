"""Current and historical stock. A copy is checked out if any of its rentals has no return date."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.functions.clock import exact_seconds_between, timestamp_ntz_lit
from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.intervals import find_overlapping_pairs, trim_overlaps

FILM_STORE_KEY = ("film_id", "store_id")

_RENTAL_KEY = ("inventory_id", "rental_id")
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86_400


def get_current_renters(rental: DataFrame) -> DataFrame:
    """Return ``(inventory_id, customer_id)`` from the latest open rental of each copy."""
    order_cols = ["rental_date", "rental_id"]
    open_rentals = _open(rental).select("inventory_id", "customer_id", *order_cols)
    return keep_latest(open_rentals, ["inventory_id"], order_cols).drop(*order_cols)


def with_stock_flag(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Add ``in_stock`` to each copy."""
    checked_out = _checked_out_copies(rental).withColumn("in_stock", F.lit(False))
    return inventory.join(checked_out, "inventory_id", "left").fillna(
        {"in_stock": True}
    )


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Return the current renter of each copy, or null if it is in stock."""
    return inventory.select("inventory_id").join(
        get_current_renters(rental), "inventory_id", "left"
    )


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Return the ``in_stock`` flag for each copy."""
    return with_stock_flag(inventory, rental).select("inventory_id", "in_stock")


def film_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Count copies per film and store, and collect the available inventory IDs.

    For groups too large to collect into one array, use `with_stock_flag` to get one row per copy.
    """
    available_id = F.when(F.col("in_stock"), F.col("inventory_id"))
    by_film_store = with_stock_flag(inventory, rental).groupBy(*FILM_STORE_KEY)
    return by_film_store.agg(
        F.count("*").alias("copies"),
        F.count(available_id).alias("available_count"),
        F.sort_array(F.collect_list(available_id)).alias("inventory_ids"),
    )


def film_not_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Return checked-out copies with their film and store."""
    checked_out = inventory.join(
        _checked_out_copies(rental), "inventory_id", "left_semi"
    )
    return checked_out.select(*FILM_STORE_KEY, "inventory_id")


def copies_out_by_day(
    inventory: DataFrame, rental: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count each store's checked-out and in-stock copies at the start of each day in a period.

    Each rental produces a +1 and a -1 delta instead of one row per day. Deltas are aggregated
    before the running sum, so each store's window partition has only one row per day.
    """
    num_days = (last_day - first_day).days + 1
    period_start = timestamp_ntz_lit(datetime.combine(first_day, time()))

    def ceil_day_offset(timestamp_col: str) -> Column:
        return F.ceil(
            exact_seconds_between(period_start, F.col(timestamp_col)) / _SECONDS_PER_DAY
        ).cast("int")

    intervals = rental.select(
        *_RENTAL_KEY,
        F.greatest(ceil_day_offset("rental_date"), F.lit(0)).alias("start"),
        F.least(ceil_day_offset("return_date"), F.lit(num_days)).alias("end"),
    )
    disjoint_intervals = trim_overlaps(intervals, *_RENTAL_KEY).join(
        inventory, "inventory_id"
    )
    deltas = disjoint_intervals.selectExpr(
        "store_id", "stack(2, start, 1L, end, -1L) AS (day, step)"
    )
    date_spine = (
        inventory.groupBy("store_id")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*", f"explode(sequence(0, {num_days - 1}, 1)) AS day", "0L AS step"
        )
    )
    daily_deltas = (
        date_spine.unionByName(
            deltas.filter(F.col("day") < num_days), allowMissingColumns=True
        )
        .groupBy("store_id", "day")
        .agg(F.sum("step").alias("step"), F.max("copies").alias("copies"))
    )
    copies_out = F.sum("step").over(Window.partitionBy("store_id").orderBy("day"))
    return daily_deltas.select(
        "store_id",
        F.date_add(F.lit(first_day.isoformat()), "day").alias("stock_date"),
        copies_out.alias("copies_out"),
        (F.col("copies") - copies_out).alias("copies_in"),
    )


def film_utilization(
    inventory: DataFrame, rental: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute copy utilization per film and store over a period, counting overlaps only once."""
    intervals = rental.select(
        *_RENTAL_KEY,
        F.greatest("rental_date", timestamp_ntz_lit(start)).alias("start"),
        F.least("return_date", timestamp_ntz_lit(end)).alias("end"),
    )
    seconds_out = F.sum(exact_seconds_between(F.col("start"), F.col("end"))).alias(
        "seconds_out"
    )
    copy_usage = (
        trim_overlaps(intervals, *_RENTAL_KEY).groupBy("inventory_id").agg(seconds_out)
    )
    hours_out = F.zeroifnull(F.sum("seconds_out")).cast("double") / _SECONDS_PER_HOUR
    film_store_usage = (
        inventory.join(copy_usage, "inventory_id", "left")
        .groupBy(*FILM_STORE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.isnull("seconds_out")).alias("idle_copies"),
            hours_out.alias("hours_out"),
        )
    )
    period_hours = (end - start) / timedelta(hours=1)
    return film_store_usage.withColumn(
        "utilization", F.col("hours_out") / (F.col("copies") * period_hours)
    )


def overlapping_rentals(rental: DataFrame) -> DataFrame:
    """Return each pair of overlapping rentals of the same copy, with the overlap interval."""
    intervals = rental.withColumnsRenamed(
        {"rental_date": "start", "return_date": "end"}
    )
    pairs = find_overlapping_pairs(intervals, *_RENTAL_KEY)
    return pairs.toDF(
        "inventory_id", "rental_id_a", "rental_id_b", "overlap_start", "overlap_end"
    )


def _open(rental: DataFrame) -> DataFrame:
    return rental.filter("return_date IS NULL")


def _checked_out_copies(rental: DataFrame) -> DataFrame:
    return _open(rental).select("inventory_id").distinct()
