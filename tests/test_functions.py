"""Test column functions on hand-picked values. Names, emails and phone numbers are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from tidyreel.functions import clock, contacts, numbers, parsing, terms, text
from tidyreel.functions.stemming import english_stem
from tidyreel.plans.imports.cleansing import AGE_GROUPS, DATE_LAYOUTS
from tidyreel.sources.literals import create_literal_table

# Word/stem pairs covering every step of the published stemming algorithm.
STEMS = """
    caresses caress ties tie cries cri gas gas gaps gap kiwis kiwi bus bus agreed agre feed feed
    luxuriated luxuri hopping hop hoping hope sing sing falling fall cry cri by by say say
    consigned consign consignment consign consistency consist consistently consist
    consolation consol consolatory consolatori consolidating consolid consolingly consol
    conspicuously conspicu conspiracy conspiraci conspirators conspir constables constabl
    constancy constanc knackeries knackeri kneeling kneel knightly knight knitting knit knives knive
    generously generous communism communism relational relat hopefulness hope electricity electr
    adoption adopt controlling control formative format analogies analog rationalization ration
    skies sky dying die news news innings inning youthfully youth annoyance annoy çağlar çağlar
""".split()


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each dictionary key to its value."""

    def assert_maps(column_fn, expected: dict, data_type: str = "string") -> None:
        df = create_literal_table(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(collect_rows(df.select("value", column_fn(F.col("value")))))
            == expected
        )

    return assert_maps


def test_clean_name_capitalizes_after_any_separator(check):
    expected = {
        " ANNE-marie o'neil ": "Anne-Marie O'Neil",
        "Ada": "Ada",
        "İREM": "Irem",
        "\tada  b": "\tAda  B",
        "3RD": "3rd",
        "ⓐb": "ⓐB",
        "  ": None,
        None: None,
    }
    check(contacts.clean_name, expected)


def test_clean_email_requires_full_match(check):
    expected = {
        " İ.X@Mail.TEST ": "i.x@mail.test",
        "a@b.co\n": None,
        "a[at]b.co": None,
        "": None,
    }
    check(contacts.clean_email, expected)


def test_clean_phone_normalizes_country_code(check):
    variants = ["+90 555 123 4567", "0555-123-4567", "(555) 123-4567"]
    check(contacts.clean_phone, dict.fromkeys(variants, "+905551234567"))
    check(
        contacts.clean_phone,
        dict.fromkeys(["9005551234567", "555123456", "none", None]),
    )


def test_parse_int_rejects_signs_exponents_and_overflow(check):
    invalid = ["+5", "-0", "1e3", "12\n", "1.0", "2147483648", "٣", ""]
    check(
        parsing.parse_int,
        {" 007 ": 7, "2147483647": 2**31 - 1, **dict.fromkeys(invalid)},
    )


def test_parse_money_rounds_half_up_and_rejects_invalid_amounts(check):
    invalid = ["1e3", "1,50", "-1.00", ".5", "9999999999.995"]
    check(
        parsing.parse_money,
        {"1.005": Decimal("1.01"), "0": 0, **dict.fromkeys(invalid)},
    )


def test_parse_date_requires_valid_date_in_supported_format(check):
    leap_day = dict.fromkeys(
        ["2024-02-29", " 29/02/2024 ", "29.02.2024"], date(2024, 2, 29)
    )
    invalid = dict.fromkeys(
        ["31/02/2026", "2026/31/05", "2026-1-5", "0000-01-01", "01/02.2026"]
    )
    check(lambda value: parsing.parse_date(value, DATE_LAYOUTS), leap_day | invalid)


def test_bucket_lower_bound_is_inclusive(check):
    expected = {
        0: "18-24",
        24: "18-24",
        25: "25-34",
        35: "35-49",
        50: "50+",
        None: None,
    }
    check(lambda age: numbers.bucket_label(age, AGE_GROUPS), expected, "int")


def test_percent_rounds_exactly_at_half_boundary(check):
    numerator = F.lit(10**9).cast("long")
    denominator = 2 * 10**13
    expected = {
        denominator: Decimal("0.01"),
        denominator + 1: 0,
        3 * 10**9: Decimal("33.33"),
        0: None,
    }
    check(lambda total: numbers.percent(numerator, total), expected, "bigint")


def test_elapsed_days_ignore_daylight_saving(check):
    start = clock.timestamp_ntz_lit(datetime(2026, 3, 8, 2, 30))
    expected = {
        datetime(2026, 3, 9, 2, 30): 1,
        datetime(2026, 3, 9, 2, 29, 59, 999_999): 0,
    }
    check(lambda end: clock.full_days_between(start, end), expected, "timestamp_ntz")


def test_term_positions_skip_over_stop_words(check):
    positions_by_term = {"fox": [3], "hats": [5], "red": [2, 4]}
    index = [
        {"term": term, "positions": positions}
        for term, positions in positions_by_term.items()
    ]
    expected = {"The Red Fox: red hats": index, "the": [], None: []}
    check(lambda value: terms.term_positions(terms.tokens(value), ["the"]), expected)


def test_english_stems(check):
    check(english_stem, dict(zip(STEMS[::2], STEMS[1::2])))


def test_group_concat_sorts_and_skips_nulls(spark):
    df = create_literal_table(
        spark, [(1, "b"), (1, None), (1, "a"), (1, "b"), (2, None)], "k int, v string"
    )
    result_df = df.groupBy("k").agg(
        text.group_concat("v"), text.group_concat("v", distinct=True)
    )
    assert sorted(collect_rows(result_df)) == [(1, "a, b, b", "a, b"), (2, None, None)]
