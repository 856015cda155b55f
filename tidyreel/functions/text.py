"""String helpers for case, whitespace, regexes and concatenation. Trimming strips spaces only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, as_column

WORD_CHARACTERS = r"\p{L}\p{N}"


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules, except that the Turkish ``İ`` becomes a plain ``i``."""
    return F.lower(F.replace(text, F.lit("İ"), F.lit("i")))


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim and lowercase text to normalise it for comparison."""
    return lower_case(F.trim(text))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(
        F.upper(F.substring(text, 1, 1)), lower_case(F.substr(text, F.lit(2)))
    )


def title_case(text: ColumnOrName) -> Column:
    """Start every run of letters or numbers with a capital: ``Anne-Marie O'Neil``.

    Spark's ``initcap`` starts a word only after a space.
    """
    # Each segment is a word plus trailing separators. The added space starts the leading segment.
    segments = F.regexp_extract_all(
        F.concat(F.lit(" "), lower_case(text)),
        F.lit(rf"(?:\A|[{WORD_CHARACTERS}]+)[^{WORD_CHARACTERS}]*"),
        0,
    )
    title_cased = F.substr(
        F.array_join(F.transform(segments, _uppercase_first), ""), F.lit(2)
    )
    # Most names are a single word, and the first two branches are several times faster.
    return (
        F.when(matches(text, "[A-Z][a-z]*"), as_column(text))
        .when(matches(text, r"\p{L}+"), _uppercase_first(lower_case(text)))
        .otherwise(title_cased)
    )


def extract_digits(text: ColumnOrName) -> Column:
    """Keep only the characters 0 to 9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.trim(text))


def fill_default(text: ColumnOrName, default: str) -> Column:
    """Trim the text, returning ``default`` if it is null or blank."""
    return F.coalesce(blank_to_null(text), F.lit(default))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.when(matches(text, pattern), as_column(text))


def format_mask(text: ColumnOrName) -> Column:
    """Return a value's format mask: ``9`` for each digit and ``A`` for each run of letters."""
    return F.regexp_replace(F.regexp_replace(text, "[0-8]", "9"), r"\p{L}+", "A")


def group_concat(
    text: ColumnOrName, separator: str = ", ", distinct: bool = False
) -> Column:
    """Concatenate a group's non-null strings in code point order, or return null if it has none.

    The result grows with the group, so use this only when the full string is required.
    """
    texts = F.sort_array(F.collect_set(text) if distinct else F.collect_list(text))
    return F.when(F.count(text) > 0, F.array_join(texts, separator))


def to_json(record: Column) -> Column:
    """Serialise a struct to JSON, preserving null fields and microsecond timestamp precision."""
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    return F.to_json(record, options)


def _uppercase_first(text: Column) -> Column:
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))
