"""The rental database in third normal form, as stored and dumped by an OLTP system.

The fifteen-table schema has separate tables for actors, categories, cities, countries, languages
and stores. Reports read eight denormalized tables, so these lookup joins run once rather than in
every query.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel import schemas
from tidyreel.functions.text import group_concat
from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.keys import extract_dimension
from tidyreel.operators.metrics import write_with_metrics
from tidyreel.plans.recovery.dumps import audit_load, restore_dump, build_load_metrics
from tidyreel.plans.rentals.catalogue import explode_categories, film_stems
from tidyreel.session import run_concurrently
from tidyreel.sources.scratch import scratch_scope
from tidyreel.sources.warehouse import Warehouse
from tidyreel.tablespec import ReferentialAction, ForeignKey, TableSpec, build_catalogue

_LAST_UPDATE_DDL = "last_update timestamp_ntz NOT NULL"
_NAME_COLUMNS_DDL = "first_name varchar(45) NOT NULL, last_name varchar(45) NOT NULL"


def _retarget_customer_foreign_keys(spec: TableSpec) -> TableSpec:
    foreign_keys = [
        (
            replace(key, parent="customer")
            if key.parent == schemas.RENTAL_CUSTOMER.name
            else key
        )
        for key in spec.foreign_keys
    ]
    return replace(spec, foreign_keys=tuple(foreign_keys))


def _build_bridge_spec(name: str, *parents: str) -> TableSpec:
    key = tuple(f"{parent}_id" for parent in parents)
    columns = ", ".join(
        [*(f"{column} bigint NOT NULL" for column in key), _LAST_UPDATE_DDL]
    )
    return TableSpec(
        name, columns, key, foreign_keys=tuple(map(ForeignKey, key, parents))
    )


NORMALIZED_TABLES = build_catalogue(
    TableSpec(
        "actor", f"actor_id bigint NOT NULL, {_NAME_COLUMNS_DDL}, {_LAST_UPDATE_DDL}"
    ),
    replace(
        schemas.ADDRESS,
        columns=f"""address_id bigint NOT NULL, address varchar(50) NOT NULL, address2 varchar(50),
        district varchar(20) NOT NULL, city_id bigint NOT NULL, postal_code varchar(10),
        phone varchar(20) NOT NULL, {_LAST_UPDATE_DDL}""",
        foreign_keys=(
            ForeignKey("city_id", "city", on_update=ReferentialAction.RESTRICT),
        ),
    ),
    TableSpec(
        "category",
        f"category_id bigint NOT NULL, name varchar(25) NOT NULL, {_LAST_UPDATE_DDL}",
    ),
    TableSpec(
        "city",
        f"city_id bigint NOT NULL, city varchar(50) NOT NULL, country_id bigint NOT NULL, {_LAST_UPDATE_DDL}",
        foreign_keys=(
            ForeignKey("country_id", "country", on_update=ReferentialAction.RESTRICT),
        ),
    ),
    TableSpec(
        "country",
        f"country_id bigint NOT NULL, country varchar(50) NOT NULL, {_LAST_UPDATE_DDL}",
    ),
    replace(schemas.RENTAL_CUSTOMER, name="customer"),
    replace(
        schemas.FILM,
        columns=f"""film_id bigint NOT NULL, title varchar(255) NOT NULL, description string,
        release_year int, language_id bigint NOT NULL, rental_duration int NOT NULL,
        rental_rate decimal(4,2) NOT NULL, length int, replacement_cost decimal(5,2) NOT NULL,
        rating string, {_LAST_UPDATE_DDL}, special_features array<string>, fulltext string NOT NULL""",
        foreign_keys=(ForeignKey("language_id", "language"),),
    ),
    _build_bridge_spec("film_actor", "actor", "film"),
    _build_bridge_spec("film_category", "film", "category"),
    schemas.INVENTORY,
    TableSpec(
        "language",
        f"language_id bigint NOT NULL, name char(20) NOT NULL, {_LAST_UPDATE_DDL}",
    ),
    _retarget_customer_foreign_keys(schemas.PAYMENT),
    _retarget_customer_foreign_keys(schemas.RENTAL),
    replace(
        schemas.STAFF,
        columns=f"""staff_id bigint NOT NULL, {_NAME_COLUMNS_DDL}, address_id bigint NOT NULL,
        email varchar(50), store_id bigint NOT NULL, active boolean NOT NULL,
        username varchar(16) NOT NULL, password varchar(40), {_LAST_UPDATE_DDL}, picture binary""",
        unique=(),
        foreign_keys=(ForeignKey("address_id", "address"),),
    ),
    TableSpec(
        "store",
        f"""store_id bigint NOT NULL, manager_staff_id bigint NOT NULL, address_id bigint NOT NULL,
        {_LAST_UPDATE_DDL}""",
        unique=(("manager_staff_id",),),
        foreign_keys=(
            ForeignKey("manager_staff_id", "staff"),
            ForeignKey("address_id", "address"),
        ),
    ),
)


def flatten(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Denormalize the `NORMALIZED_TABLES` into the rental tables used by the reports.

    A looked-up name is null if its parent row is missing. Staff passwords are dropped, as are the
    stored search terms, which the term index rebuilds.
    """
    cities = (
        tables["city"].join(tables["country"], "country_id", "left").drop("last_update")
    )
    languages = tables["language"].selectExpr(
        "language_id", "rtrim(name) AS language_name"
    )
    categories = (
        tables["film_category"]
        .join(tables["category"], "category_id")
        .groupBy("film_id")
        .agg(F.sort_array(F.collect_set("name")).alias("categories"))
    )
    films = (
        tables["film"]
        .join(languages, "language_id", "left")
        .join(categories, "film_id", "left")
    )
    roles = tables["film_actor"].drop("last_update")
    stores = tables["store"].selectExpr(
        "manager_staff_id AS staff_id",
        "store_id AS managed_store_id",
        "address_id AS store_address_id",
    )
    flattened = {
        **tables,
        "address": tables["address"].join(cities, "city_id", "left"),
        "film": films.withColumnRenamed("length", "film_length"),
        "film_actor": tables["actor"].join(roles, "actor_id", "left"),
        "rental_customer": tables["customer"],
        "staff": tables["staff"].join(stores, "staff_id", "left"),
    }
    return {
        name: flattened[name].select(*spec.names)
        for name, spec in schemas.RENTAL_TABLES.items()
    }


def normalize(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Split the rental tables into the `NORMALIZED_TABLES`, reversing `flatten`.

    Countries, cities, languages and categories get surrogate keys in name order. Actors are
    deduplicated to their latest row, and each film's search terms are recomputed.
    """
    address, film, roles, staff = map(
        tables.get, ("address", "film", "film_actor", "staff")
    )
    film_categories = explode_categories(film)
    last_update = F.max("last_update").alias("last_update")
    dimensions = run_concurrently(
        film.sparkSession,
        {
            "country": lambda: extract_dimension(
                address, "country_id", ["country"], last_update
            ),
            "city": lambda: extract_dimension(
                address, "city_id", ["country", "city"], last_update
            ),
            "language": lambda: extract_dimension(
                film, "language_id", ["language_name"], last_update
            ),
            "category": lambda: extract_dimension(
                film_categories, "category_id", ["category"], last_update
            ),
            "film": lambda: _with_search_terms(film),
        },
    )
    lookups = {name: df.drop("last_update") for name, df in dimensions.items()}
    films = dimensions["film"].join(lookups["language"], "language_name")
    normalized = {
        **tables,
        "actor": keep_latest(roles, ["actor_id"], ["last_update", "film_id"]),
        "address": address.join(lookups["city"], ["country", "city"]),
        "category": dimensions["category"].withColumnRenamed("category", "name"),
        "city": dimensions["city"].join(lookups["country"], "country"),
        "country": dimensions["country"],
        "customer": tables["rental_customer"],
        "film": films.withColumnRenamed("film_length", "length"),
        "film_actor": roles.filter("film_id IS NOT NULL"),
        "film_category": film_categories.join(lookups["category"], "category"),
        "language": dimensions["language"].withColumnRenamed("language_name", "name"),
        "staff": staff.withColumn("password", F.lit(None).cast("string")),
        "store": staff.filter(
            "coalesce(managed_store_id, store_address_id) IS NOT NULL"
        ).selectExpr(
            "managed_store_id AS store_id",
            "staff_id AS manager_staff_id",
            "store_address_id AS address_id",
            "last_update",
        ),
    }
    return {
        name: normalized[name].select(*spec.names)
        for name, spec in NORMALIZED_TABLES.items()
    }


def publish_normalized(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish the normalized rental tables along with their key constraint violations.

    Returns each table's counts of rows, duplicate keys and orphan references, and its next id.
    """
    with scratch_scope(warehouse.spark), warehouse.publish() as draft:

        def write_table(name: str, df: DataFrame) -> dict[str, int]:
            metric_exprs = build_load_metrics(NORMALIZED_TABLES[name], F.lit(True))
            return write_with_metrics(partial(draft.replace, name), df, **metric_exprs)

        write_jobs = {
            name: partial(write_table, name, df)
            for name, df in normalize(tables).items()
        }
        load_metrics = run_concurrently(warehouse.spark, write_jobs)
        return audit_load(draft, NORMALIZED_TABLES, load_metrics).drop("rejected_lines")


def restore_normalized_dump(
    spark: SparkSession,
    dump_folder: str,
    target_folder: str,
    table_of_file: Mapping[str, str] | None = None,
) -> DataFrame:
    """Restore a normalized dump, publish the denormalized tables and return the restore summary.

    The fifteen source tables, with their rejected lines and key violations, are stored in the
    warehouse at ``<target_folder>/normalized``.
    """
    normalized_warehouse = Warehouse(spark, f"{target_folder}/normalized")
    summary = restore_dump(
        spark,
        dump_folder,
        normalized_warehouse.root,
        NORMALIZED_TABLES,
        table_of_file=table_of_file,
    )
    release = normalized_warehouse.current()
    with Warehouse(spark, target_folder).publish() as draft:
        draft.replace_all(
            flatten({name: release.read(name) for name in NORMALIZED_TABLES})
        )
    return summary


def _with_search_terms(film: DataFrame) -> DataFrame:
    """Add ``fulltext``: each film's stems and their positions, as in ``'fox':3 'red':2,4``."""
    positions = F.array_join(F.col("positions").cast("array<string>"), ",")
    fulltext = group_concat(F.concat(F.lit("'"), "term", F.lit("':"), positions), " ")
    search_terms = film_stems(film).groupBy("film_id").agg(fulltext.alias("fulltext"))
    return film.join(search_terms, "film_id", "left").fillna({"fulltext": ""})
