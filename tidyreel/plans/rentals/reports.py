"""Standard reports, registered as SQL views and published as warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.numbers import MONEY_TYPE
from tidyreel.operators.metrics import stack_metrics
from tidyreel.plans.rentals import catalogue, directory, sales
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import Warehouse


def build_standard_reports(
    tables: Mapping[str, DataFrame], copy_sales: DataFrame
) -> dict[str, DataFrame]:
    """Return the seven standard reports as lazy DataFrames, keyed by name."""
    film_tables = tables["film"], tables["film_actor"]
    return {
        "actor_info": catalogue.actor_info(*film_tables),
        "customer_list": directory.customer_list(
            tables["rental_customer"], tables["address"]
        ),
        "film_list": catalogue.film_list(*film_tables),
        "nicer_but_slower_film_list": catalogue.nicer_but_slower_film_list(
            *film_tables
        ),
        "sales_by_film_category": sales.sales_by_film_category(
            copy_sales, tables["film"]
        ),
        "sales_by_store": sales.sales_by_store(
            copy_sales, tables["staff"], tables["address"]
        ),
        "staff_list": directory.staff_list(tables["staff"], tables["address"]),
    }


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register the rental tables and their reports as temporary views."""
    reports = build_standard_reports(tables, _build_sales_by_copy(tables))
    for name, df in {**tables, **reports}.items():
        df.createOrReplaceTempView(name)


def publish_reports(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register the views, overwrite all report tables in one commit, and return summary metrics."""
    register_views(tables)
    with warehouse.publish() as transaction:
        # Materialize the totals shared by both sales reports so the payment joins run only once.
        published = transaction.replace_all(
            build_standard_reports(tables, materialize(_build_sales_by_copy(tables)))
        )
    return stack_metrics(
        {name: _summarize_report(df) for name, df in published.items()}, "report_name"
    )


def _build_sales_by_copy(tables: Mapping[str, DataFrame]) -> DataFrame:
    return sales.sales_by_copy(tables["payment"], tables["rental"], tables["inventory"])


def _summarize_report(report: DataFrame) -> DataFrame:
    total = F.sum("total_sales") if "total_sales" in report.columns else F.lit(None)
    return report.agg(
        F.count("*").alias("row_count"), total.cast(MONEY_TYPE).alias("total_sales")
    )
