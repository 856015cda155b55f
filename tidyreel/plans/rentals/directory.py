"""Customer and staff address lists. Rows without a matching address are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.contacts import full_name

_CONTACT_COLUMNS = ("name", "address", "zip_code", "phone", "city", "country")


def customer_list(rental_customer: DataFrame, address: DataFrame) -> DataFrame:
    """Return customers with their address, active status and home store."""
    return _with_address(rental_customer, address).selectExpr(
        "customer_id AS id",
        *_CONTACT_COLUMNS,
        "if(activebool, 'active', '') AS notes",
        "store_id AS sid",
    )


def staff_list(staff: DataFrame, address: DataFrame) -> DataFrame:
    """Return active and inactive staff with their personal address and store."""
    return _with_address(staff, address).selectExpr(
        "staff_id AS id", *_CONTACT_COLUMNS, "store_id AS sid"
    )


def _with_address(people: DataFrame, address: DataFrame) -> DataFrame:
    return people.join(address, "address_id").withColumns(
        {"name": full_name(), "zip_code": F.col("postal_code")}
    )
