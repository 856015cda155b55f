"""Table definitions for the customer import and the rental database."""

from decimal import Decimal

from tidyreel.functions.contacts import EMAIL_PATTERN
from tidyreel.tablespec import (
    ReferentialAction,
    ClockDefault,
    ForeignKey,
    TableSpec,
    build_catalogue,
)

# The fields of a customer CSV record, in file order. Staging stores each as "<field>_raw".
ORDER_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "age",
    "city",
    "country",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
)
RAW_COLUMNS = tuple(f"{name}_raw" for name in ORDER_FIELDS)

# Film ratings, ordered from least to most restrictive.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")

STAGING_CUSTOMERS = TableSpec(
    "staging_customers",
    f"""staging_id bigint NOT NULL, source_file string,
    {", ".join(f"{name} string" for name in RAW_COLUMNS)}, loaded_at timestamp_ntz""",
    defaults={"loaded_at": ClockDefault.RUN_TIME},
)

CITY_LOOKUP = TableSpec(
    "dim_city_lookup",
    "city_alias string NOT NULL, city_name string NOT NULL, country_code varchar(2) NOT NULL",
)

FINAL_CUSTOMERS = TableSpec(
    "final_customers",
    """customer_id bigint NOT NULL, source_staging_id bigint NOT NULL, full_name string NOT NULL,
    email string NOT NULL, phone string NOT NULL, age int NOT NULL, age_group string NOT NULL,
    customer_segment string NOT NULL, city string NOT NULL, country_code string NOT NULL,
    order_date date NOT NULL, product_id int NOT NULL, quantity int NOT NULL,
    unit_price decimal(12,2) NOT NULL, total_amount decimal(12,2), loaded_at timestamp_ntz""",
    unique=(("source_staging_id",), ("email", "phone")),
    checks={
        "email": rf"email RLIKE r'\A{EMAIL_PATTERN}\z'",
        "phone": r"phone RLIKE r'\A\+90[0-9]{10}\z'",
        "age": "age BETWEEN 0 AND 120",
        "quantity": "quantity > 0",
        "unit_price": "unit_price >= 0",
    },
    defaults={"loaded_at": ClockDefault.RUN_TIME},
    generated={"total_amount": "try_cast(quantity * unit_price AS decimal(12,2))"},
)

RAW_LINES = TableSpec(
    "raw_lines",
    """file_id bigint NOT NULL, folder string NOT NULL, file_name string NOT NULL,
    line_no bigint NOT NULL, line_text string NOT NULL""",
    composite_key=("file_id", "line_no"),
)

ADDRESS = TableSpec(
    "address",
    """address_id bigint NOT NULL, address varchar(50) NOT NULL, address2 varchar(50),
    district varchar(20) NOT NULL, city varchar(50) NOT NULL, country varchar(50) NOT NULL,
    postal_code varchar(10), phone varchar(20) NOT NULL, last_update timestamp_ntz NOT NULL""",
    defaults={"last_update": ClockDefault.RUN_TIME},
)

FILM = TableSpec(
    "film",
    """film_id bigint NOT NULL, title varchar(255) NOT NULL, description string, release_year int,
    language_name varchar(20) NOT NULL, rental_duration int NOT NULL,
    rental_rate decimal(4,2) NOT NULL, film_length int, replacement_cost decimal(5,2) NOT NULL,
    rating string, last_update timestamp_ntz NOT NULL, special_features array<string>,
    categories array<string>""",
    checks={
        "rating": f"rating IN {RATINGS}",
        "release_year": "release_year BETWEEN 1901 AND 2155",
    },
    defaults={
        "rental_duration": 3,
        "rental_rate": Decimal("4.99"),
        "replacement_cost": Decimal("19.99"),
        "rating": "G",
        "last_update": ClockDefault.RUN_TIME,
    },
)

FILM_ACTOR = TableSpec(
    "film_actor",
    """actor_id bigint NOT NULL, film_id bigint, first_name varchar(45) NOT NULL,
    last_name varchar(45) NOT NULL, last_update timestamp_ntz NOT NULL""",
    composite_key=("actor_id", "film_id"),
    foreign_keys=(ForeignKey("film_id", "film"),),
    defaults={"last_update": ClockDefault.RUN_TIME},
)

INVENTORY = TableSpec(
    "inventory",
    """inventory_id bigint NOT NULL, film_id bigint NOT NULL, store_id bigint NOT NULL,
    last_update timestamp_ntz NOT NULL""",
    foreign_keys=(ForeignKey("film_id", "film"),),
    defaults={"last_update": ClockDefault.RUN_TIME},
)

PAYMENT = TableSpec(
    "payment",
    """payment_id bigint NOT NULL, customer_id bigint NOT NULL, staff_id bigint NOT NULL,
    rental_id bigint NOT NULL, amount decimal(5,2) NOT NULL, payment_date timestamp_ntz NOT NULL""",
    foreign_keys=(
        ForeignKey("customer_id", "rental_customer"),
        ForeignKey("staff_id", "staff"),
        ForeignKey("rental_id", "rental", on_delete=ReferentialAction.SET_NULL),
    ),
)

RENTAL = TableSpec(
    "rental",
    """rental_id bigint NOT NULL, rental_date timestamp_ntz NOT NULL, inventory_id bigint NOT NULL,
    customer_id bigint NOT NULL, return_date timestamp_ntz, staff_id bigint NOT NULL,
    last_update timestamp_ntz NOT NULL""",
    unique=(("rental_date", "inventory_id", "customer_id"),),
    foreign_keys=(
        ForeignKey("inventory_id", "inventory"),
        ForeignKey("customer_id", "rental_customer"),
        ForeignKey("staff_id", "staff", on_update=ReferentialAction.RESTRICT),
    ),
    defaults={"last_update": ClockDefault.RUN_TIME},
)

RENTAL_CUSTOMER = TableSpec(
    "rental_customer",
    """customer_id bigint NOT NULL, store_id bigint NOT NULL, first_name varchar(45) NOT NULL,
    last_name varchar(45) NOT NULL, email varchar(50), address_id bigint NOT NULL,
    activebool boolean NOT NULL, create_date date NOT NULL, last_update timestamp_ntz,
    active int""",
    foreign_keys=(ForeignKey("address_id", "address"),),
    defaults={
        "activebool": True,
        "create_date": ClockDefault.RUN_TIME,
        "last_update": ClockDefault.RUN_TIME,
    },
)

STAFF = TableSpec(
    "staff",
    """staff_id bigint NOT NULL, first_name varchar(45) NOT NULL, last_name varchar(45) NOT NULL,
    address_id bigint NOT NULL, email varchar(50), store_id bigint NOT NULL,
    active boolean NOT NULL, username varchar(16) NOT NULL, last_update timestamp_ntz NOT NULL,
    picture binary, managed_store_id bigint, store_address_id bigint""",
    unique=(("managed_store_id",),),
    foreign_keys=(
        ForeignKey("address_id", "address"),
        ForeignKey("store_address_id", "address"),
    ),
    defaults={"active": True, "last_update": ClockDefault.RUN_TIME},
)

CUSTOMER_CHANGES = TableSpec(
    "customer_changes",
    """change_id bigint NOT NULL, changed_at timestamp_ntz NOT NULL, op string NOT NULL,
    customer_id bigint NOT NULL, new_customer_id bigint, store_id bigint, first_name string,
    last_name string, email string, address_id bigint, activebool boolean, create_date date,
    active int""",
)

RENTAL_TABLES = build_catalogue(
    ADDRESS, FILM, FILM_ACTOR, INVENTORY, PAYMENT, RENTAL, RENTAL_CUSTOMER, STAFF
)
INPUT_TABLES = RENTAL_TABLES | build_catalogue(
    STAGING_CUSTOMERS, CITY_LOOKUP, RAW_LINES, CUSTOMER_CHANGES
)
