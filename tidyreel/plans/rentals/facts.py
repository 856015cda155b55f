"""Inner joins linking rentals and payments to copy, store and film. Unmatched rows are dropped."""

from pyspark.sql import DataFrame


def join_rental_inventory(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join rentals to inventory to add each copy's ``film_id`` and owning ``store_id``."""
    return rental.join(
        inventory.select("inventory_id", "film_id", "store_id"), "inventory_id"
    )


def join_rental_films(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Enrich each rental with its copy's store and film columns.

    Inventory is joined to film first, so the much larger rental table is joined only once.
    """
    inventory_films = inventory.drop("last_update").join(
        film.drop("last_update"), "film_id"
    )
    return rental.join(inventory_films, "inventory_id")


def map_rentals_to_stores(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``(rental_id, store_id)``: the store that a rental's payments are credited to."""
    return join_rental_inventory(rental, inventory).select("rental_id", "store_id")
