"""Parse raw strings into typed columns. Invalid values become null instead of failing the job.

Each cast is guarded by a regex, because Spark's casts also accept signs, exponents and partial
dates.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName
from tidyreel.functions.text import matches, null_unless_matches

MAX_INT = 2**31 - 1

_DATE_PARTS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_int(text: ColumnOrName, lowest: int = 0, highest: int = MAX_INT) -> Column:
    """Parse an unsigned integer between ``lowest`` and ``highest``, inclusive."""
    number = null_unless_matches(text, " *[0-9]+ *").try_cast("int")
    return F.when(number.between(lowest, highest), number)


def parse_money(text: ColumnOrName, money_type: str = "decimal(12,2)") -> Column:
    """Parse an unsigned amount with an optional fractional part after a dot, rounding half up."""
    return null_unless_matches(F.trim(text), r"[0-9]+(?:\.[0-9]+)?").try_cast(
        money_type
    )


def parse_date(text: ColumnOrName, layouts: Sequence[str]) -> Column:
    """Parse a valid date using any format in ``layouts``, built from ``yyyy``, ``MM`` and ``dd``."""
    trimmed = F.trim(text)
    iso_dates = []
    for date_format in layouts:
        pattern = re.sub(
            "yyyy|MM|dd", lambda match: _DATE_PARTS[match[0]], re.escape(date_format)
        )
        parts = [
            trimmed.substr(date_format.index(part) + 1, len(part))
            for part in _DATE_PARTS
        ]
        iso_dates.append(F.when(matches(trimmed, pattern), F.concat_ws("-", *parts)))
    return F.coalesce(*iso_dates).try_cast("date")
