"""Store inventory and sales by content rating limit, such as PG-13 and below."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, as_column
from tidyreel.functions.numbers import to_money
from tidyreel.plans.rentals.sales import sales_by_copy
from tidyreel.plans.rentals.stock import FILM_STORE_KEY, with_stock_flag
from tidyreel.schemas import RATINGS

_COUNT_COLUMNS = ("copies", "films", "films_in_stock")


def rating_rank(rating: ColumnOrName) -> Column:
    """Return a rating's sortable ordinal (1 is the least restrictive), or null if unknown."""
    return F.nullifzero(F.array_position(F.lit(list(RATINGS)), as_column(rating))).cast(
        "int"
    )


def store_offer_by_rating(
    inventory: DataFrame, film: DataFrame, rental: DataFrame, payment: DataFrame
) -> DataFrame:
    """Aggregate each store's copies, films, films in stock and sales up to each rating limit."""
    copy_sales = sales_by_copy(payment, rental, inventory).select(
        *FILM_STORE_KEY, "total_sales"
    )
    copy_stock = with_stock_flag(inventory, rental).select(*FILM_STORE_KEY, "in_stock")
    by_film_store = copy_stock.unionByName(
        copy_sales, allowMissingColumns=True
    ).groupBy(*FILM_STORE_KEY)
    film_store_metrics = by_film_store.agg(
        F.count("in_stock").alias("copies"),
        F.lit(1).alias("films"),
        F.bool_or("in_stock").cast("int").alias("films_in_stock"),
        F.sum("total_sales").alias("total_sales"),
    ).join(
        film.select("film_id", rating_rank("rating").alias("rank")), "film_id", "left"
    )

    def aggregate_up_to_rating(rating: str, rank: int) -> Column:
        def sum_measure(measure: str) -> Column:
            return F.sum(F.when(F.col("rank") <= rank, F.col(measure)))

        return F.struct(
            F.lit(rating).alias("rating_limit"),
            F.lit(rank).alias("rating_rank"),
            *[F.zeroifnull(sum_measure(name)).alias(name) for name in _COUNT_COLUMNS],
            to_money(sum_measure("total_sales")).alias("total_sales"),
        )

    rating_totals = F.array(
        [aggregate_up_to_rating(rating, rank) for rank, rating in enumerate(RATINGS, 1)]
    )
    store_totals = film_store_metrics.groupBy("store_id").agg(
        rating_totals.alias("limits")
    )
    return store_totals.select("store_id", F.inline("limits"))
