"""Small synthetic tables that cover the edge cases their schemas allow.

Every key is skewed, with one value accounting for about a third of the rows. Ids are negative, very
large or orphaned, timestamps fall on report boundaries and in a daylight saving gap, and text is
deliberately corrupted.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tidyreel.schemas import INPUT_TABLES, ORDER_FIELDS, RENTAL_TABLES

NAMES = [
    "ada",
    " ADA ",
    "İrem",
    "ışıl",
    "anne-marie o'neil",
    "\tada",
    "a b",
    "3rd",
    "-x",
    "𐐨𐐀",
]
TEXTS = [
    *NAMES,
    "",
    "NULL",
    "a\tb\nc\rd",
    "\\N",
    "\\.",
    "\\\\n",
    'say "{a,b}"',
    "x" * 46,
    "é" * 300,
]
WORDS = [
    "Lighthouse",
    "keeper",
    "STORM",
    "the",
    "lighthouse-keeper's",
    "İzmir",
    "of",
    "12",
    "…",
]
CATEGORIES = ["Noir", "noir", "Noir ", "Noir: x", "Épopée", "", "null", 'a"b\\c', None]
CITIES = {"izmir": "İzmir", "izmit": "İzmit", "muş": "Muş", "of": "Of", "Van": "Van"}

# Valid and invalid sample values for each raw field's validation rule.
RAW_VALUES = {
    "first_name": (NAMES, [None, "", "  "]),
    "last_name": ([*NAMES[:2], "long-" * 900], [None, " "]),
    "email": (
        [
            " No.Reply@TILL.example ",
            "İ@x.test",
            *[f"a{n * 7}@x.test" for n in range(150)],
        ],
        [None, "", "a@x.test\n", "a@x.t", "a b@x.test", "ü@x.test", "a@@x.test"],
    ),
    "phone": (
        [
            "+90 (555) 000-0000",
            *[f"{prefix}555{n:07}" for n in range(150) for prefix in ("", "0")],
        ],
        [None, "", "none", "9005551234567", "555123456", "٥٥٥١٢٣٤٥٦٧"],
    ),
    "age": (
        ["0", "24", " 25 ", "34", "35", "49", "50", "120", "0" * 30 + "7"],
        [None, "", "121", "-0", "-4", "+5", "12\n", "1e1", "9" * 30],
    ),
    "city": (
        ["İZMİR", " izmit ", "MUŞ", "of"],
        [None, " ", "van", "izmri", "mus", "o", "Bilinmiyor"],
    ),
    "country": (["TR"], [None, 'a "b", c']),
    "order_date": (
        [
            "2026-03-08",
            " 08/03/2026 ",
            "09.03.2026",
            "2024-02-29",
            "0001-01-01",
            "1582-10-10",
        ],
        [
            None,
            "2026-02-31",
            "0000-01-01",
            "08/03.2026",
            "2026-3-8",
            "2026-03-08 10:00",
        ],
    ),
    "product_id": (["0", "007", "2147483647"], [None, "2147483648", "1.0"]),
    "quantity": (["1", "4", "2147483647"], [None, "0", "00", "-1"]),
    "unit_price": (
        ["249.99", "249.995", "0", "62.5", "999.994", "1.005", "9999999999.99"],
        [None, "9999999999.995", "-0.00", "-0.004", "1,50", ".5", "5.", "1e3"],
    ),
}

BOUNDARY_TIMESTAMPS = [
    datetime(2026, 3, 1),
    datetime(2024, 12, 30),
    datetime(2025, 4, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2026, 1, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 4, 1),
    datetime(2026, 5, 1),
    datetime(2026, 6, 1),
    datetime(2026, 7, 1),
    datetime(2026, 7, 20, 12),
]
DELAYS = [
    timedelta(seconds=seconds, microseconds=micros)
    for seconds in (0, 60, 1800, 3600, 86_400, 4 * 86_400, -9 * 86_400)
    for micros in (0, 1, -1)
]
BAD_FIELDS = [
    "\\N",
    "",
    "x",
    "+1",
    "-007",
    "\\1",
    "1.234",
    "100.00",
    "9" * 19,
    "true",
    "{a,}",
    '{"a}',
]
BAD_FIELDS += [
    "2026-02-30",
    "2026-01-01 24:00:00",
    "2026-01-01 00:00:00.1234567",
    "\\\\xabc",
]


def format_dump_line(row: tuple) -> str:
    """Serialize a row as a PostgreSQL COPY text line, escaping character by character."""

    def format_array_element(text: str | None) -> str:
        if text is None:
            return "NULL"
        if text.upper() in ("", "NULL") or set(text) & set(' \t\n\r\f\v,{}"\\'):
            return '"' + "".join("\\" + c if c in '"\\' else c for c in text) + '"'
        return text

    def format_value(value) -> str:
        match value:
            case bool():
                return "t" if value else "f"
            case bytes():
                return "\\x" + value.hex()
            case list():
                return "{" + ",".join(map(format_array_element, value)) + "}"
            case datetime() if value.microsecond:
                return str(value).rstrip("0")
        return str(value)

    escapes = str.maketrans({"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"})
    return "\t".join(
        "\\N" if value is None else format_value(value).translate(escapes)
        for value in row
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in INPUT_TABLES.items():
        records = [
            dict(zip(spec.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class EdgeCaseTableGenerator(Random):
    """Seeded random data generator for all input tables."""

    def tables(self) -> dict[str, list[tuple]]:
        """Return the rows of every table, in no particular order."""
        tables = self._rental_tables()
        tables["dim_city_lookup"] = [
            (alias, city, "XA") for alias, city in CITIES.items()
        ]
        files = ["a.csv", "b.csv", "", None]
        tables["staging_customers"] = [
            (key, self._pick(files), *self._order(), self._maybe(self._time()))
            for key in {*self._ids(400), 250, 126, 0, -124, 1500}
        ]
        tables["raw_lines"] = self._raw_lines(tables)
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def _pick(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def _maybe(self, value):
        return None if self.random() < 0.2 else value

    def _ids(self, count: int) -> list[int]:
        offsets = [0, 0, 0, -1000, 2**33, 2**62]
        return [n + self.choice(offsets) for n in self.sample(range(2 * count), count)]

    def _parent(self, ids: list[int]) -> int:
        return self.randrange(5000, 5003) if self.random() < 0.05 else self._pick(ids)

    def _time(self) -> datetime:
        return self._pick(BOUNDARY_TIMESTAMPS) + self._pick(DELAYS)

    def _texts(self, count: int) -> list[str]:
        return [self._pick(TEXTS) for _ in range(count)]

    def _amount(self) -> Decimal:
        return Decimal(self._pick(["4.99", "0.00", "-0.50", "30.00", "2.50", "-9.99"]))

    def _order(self) -> list[str | None]:
        value_pools = [RAW_VALUES[field] for field in ORDER_FIELDS]
        return [
            self._pick(valid) if self.random() < 0.9 else self.choice(invalid)
            for valid, invalid in value_pools
        ]

    def _account(self, address_ids: list[int]) -> list:
        email = self._maybe(self._pick([*RAW_VALUES["email"][0][:30], "", "x" * 51]))
        status_fields = [
            self._pick([True, False]),
            self._pick([date(2026, 6, 1), date(1500, 1, 1)]),
        ]
        return [
            self._pick([1, 2]),
            *self._texts(2),
            email,
            self._parent(address_ids),
            *status_fields,
        ]

    def _film(self, key: int) -> tuple:
        title = " ".join(self.choices(WORDS, k=self._pick([2, 0, 1, 60])))
        description = self._maybe(
            " ".join(self.choices(WORDS + TEXTS, k=self.randrange(12)))
        )
        year = self._pick([1901, 1900, 2155, 2156, None])
        rental_terms = [
            self._pick([3, 0, 1, 7]),
            self._amount(),
            self._maybe(90),
            Decimal("19.99"),
        ]
        array_fields = [
            self._maybe(self.choices(CATEGORIES, k=self._pick([2, 0, 4])))
            for _ in range(2)
        ]
        rating = self._pick(["PG-13", "pg", None])
        return (
            key,
            title,
            description,
            year,
            *self._texts(1),
            *rental_terms,
            rating,
            self._time(),
            *array_fields,
        )

    def _employee(self, key: int, address_ids: list[int]) -> tuple:
        person_fields = [
            *self._texts(2),
            self._parent(address_ids),
            self._maybe("x" * 51),
            1,
            False,
        ]
        picture = self._maybe(self.randbytes(self._pick([0, 3, 9000])))
        store_fields = [
            self._maybe(self._pick([1, 2, 9])),
            self._maybe(self._parent(address_ids)),
        ]
        return (
            key,
            *person_fields,
            *self._texts(1),
            self._time(),
            picture,
            *store_fields,
        )

    def _change(
        self, key: int, customer_ids: list[int], address_ids: list[int]
    ) -> tuple:
        op = self._pick(["update", "insert", "delete", "DELETE"])
        row = [
            None if self.random() < 0.03 else value
            for value in self._account(address_ids[:1])
        ]
        values = [None] * 8 if op == "delete" else [*row, self._maybe(1)]
        new_customer_id = self.choice(
            [None, self.choice(customer_ids), self.randrange(5000, 5030)]
        )
        return (
            key,
            self._time(),
            op,
            self._parent(customer_ids),
            new_customer_id,
            *values,
        )

    def _rental_tables(self) -> dict[str, list[tuple]]:
        address_ids, film_ids, inventory_ids, customer_ids, staff_ids = map(
            self._ids, (15, 45, 120, 40, 8)
        )
        rentals = []
        for key in self._ids(400):
            start = self._time()
            end = self._maybe(start + self.choice(DELAYS))
            foreign_keys = self._parent(inventory_ids), self._parent(customer_ids[:30])
            rentals.append(
                (key, start, *foreign_keys, end, self._parent(staff_ids), start)
            )
        payments = []
        for key in self._ids(450):
            rental_id, start = self._pick([*rentals, (5000, BOUNDARY_TIMESTAMPS[0])])[
                :2
            ]
            foreign_keys = self._parent(customer_ids[:30]), self._parent(staff_ids)
            payments.append(
                (
                    key,
                    *foreign_keys,
                    rental_id,
                    self._amount(),
                    start + self._pick(DELAYS),
                )
            )
        actor_film_pairs = [
            (self._pick(list(range(20))), self._maybe(self._parent(film_ids)))
            for _ in range(150)
        ]
        changes = [
            self._change(key, customer_ids, address_ids) for key in self._ids(250)
        ]
        return {
            "address": [(key, *self._texts(7), self._time()) for key in address_ids],
            "film": [self._film(key) for key in film_ids],
            "film_actor": [
                (*pair, *self._texts(2), self._time())
                for pair in dict.fromkeys(actor_film_pairs)
            ],
            "inventory": [
                (key, self._parent(film_ids), self._pick([1, 2, 3]), self._time())
                for key in inventory_ids
            ],
            "payment": payments,
            "rental": rentals,
            "rental_customer": [
                (
                    key,
                    *self._account(address_ids),
                    self._maybe(self._time()),
                    self._maybe(0),
                )
                for key in customer_ids
            ],
            "staff": [self._employee(key, address_ids) for key in staff_ids],
            "customer_changes": changes + self.choices(changes, k=40),
        }

    def _csv_line(self) -> str:
        def format_field(value: str | None) -> str:
            text = (value or "").replace("\n", "\\")
            if value is not None and (set(text) & set(',"') or self.random() < 0.1):
                return '"' + text.replace('"', '""') + '"'
            return text

        line = ",".join(map(format_field, self._order()))
        malformed = [
            "",
            line + ",",
            line.partition(",")[2],
            '"' + line,
            line + '"x',
            f'a"b{line}',
        ]
        return (
            line
            if self.random() < 0.85
            else self.choice([*malformed, ",".join(ORDER_FIELDS)])
        )

    def _dump_lines(self, rows: list[tuple]) -> list[str]:
        lines = []
        for row in self.choices(rows, k=len(rows) // 2):
            fields = format_dump_line(row).split("\t")
            if self.random() < 0.3:
                fields[self.randrange(len(fields))] = self.choice(BAD_FIELDS)
            lines.append(
                "\t".join(self._pick([fields] * 12 + [fields[:-1], [*fields, ""], []]))
            )
        return lines

    def _raw_lines(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        header = "﻿" + ",".join(ORDER_FIELDS)
        row_counts = {
            "a+b c%.csv": 120,
            "_ü/x.gz": 40,
            "only header.csv": 0,
            "z.csv": 5,
        }
        files = [
            ("incoming", name, [header, *(self._csv_line() for _ in range(num_rows))])
            for name, num_rows in row_counts.items()
        ]
        for table in RENTAL_TABLES:
            first, second, ignored = (self._dump_lines(tables[table]) for _ in range(3))
            files.append((table, "same.dat", [*first, "\\.", "", *ignored[:3], "\\."]))
            files.append((table, "same.dat", second))
        return [
            (file_id, folder, name, line_no, text)
            for file_id, (folder, name, lines) in zip(self._ids(len(files)), files)
            for line_no, text in enumerate(lines, 1)
        ]
