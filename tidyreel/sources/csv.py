"""Strict CSV parsing: skip the header line and read fields by position as strings.

Spark's built-in CSV reader drops empty lines, tolerates stray quotes and does not report line
numbers. The import must account for every input line, so this module parses numbered lines instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.text import matches
from tidyreel.operators.ordered import lead, scan_groups
from tidyreel.sources.scratch import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def validate_csv_lines(lines: DataFrame, field_count: int) -> DataFrame:
    """Drop each file's header and flag well-formed lines in ``is_record``.

    A line is malformed if it has the wrong number of fields or a stray quote.
    """
    return _skip_header(lines).withColumn("is_record", _is_well_formed(field_count))


def with_csv_fields(validated_lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each record's fields into ``columns``, which are null for malformed lines.

    An unquoted empty field is null, and a quoted one is the empty string.
    """
    text = F.col("line_text")
    fields = F.when(text.contains('"'), _extract_raw_fields(text)).otherwise(
        F.split(text, ",")
    )
    tokenized = validated_lines.withColumn("fields", F.when(F.col("is_record"), fields))
    values = {
        name: _unquote_field(F.col("fields")[index])
        for index, name in enumerate(columns)
    }
    return tokenized.withColumns(values).drop("fields")


def merge_multiline_records(
    lines: DataFrame, columns: Sequence[str], max_lines: int
) -> DataFrame:
    """Merge each record with quoted line breaks into one row, keeping its first line number.

    A multiline record spans from a line with an odd number of quotes to the next such line. Lines
    are merged only if they form a well-formed record of at most ``max_lines``, so a stray quote
    cannot consume the rest of the file. Unlike Spark's ``multiLine``, this keeps files splittable.
    """
    line_key = ["file_id", "line_no"]
    has_unbalanced_quotes = ~matches("line_text", '[^"]*+(?:"[^"]*+"[^"]*+)*+')
    boundaries = materialize(
        _skip_header(lines).filter(has_unbalanced_quotes).select(*line_key)
    )
    spans = scan_groups(boundaries, ["file_id"], ["line_no"], last_no=lead("line_no"))
    parts = lines.join(
        _explode_spans(spans.filter(f"last_no - line_no < {max_lines}")), line_key
    )

    file_columns = [
        column for column in lines.columns if column not in ("line_no", "line_text")
    ]
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))
    merged = materialize(
        parts.groupBy(*file_columns, F.col("first_no").alias("line_no"), "last_no")
        .agg(F.array_join(sorted_lines["line_text"], "\n").alias("line_text"))
        .filter(_is_well_formed(len(columns)))
    )
    # A line that ends one record cannot begin another.
    records = merged.join(
        merged.select("file_id", "last_no").toDF(*line_key), line_key, "left_anti"
    )
    return lines.join(_explode_spans(records), line_key, "left_anti").unionByName(
        records.drop("last_no")
    )


def _explode_spans(spans: DataFrame) -> DataFrame:
    line_no_expr = "explode(sequence(line_no, last_no)) AS line_no"
    return materialize(
        spans.selectExpr("file_id", "line_no AS first_no", "last_no", line_no_expr)
    )


def _skip_header(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") != 1)


def _is_well_formed(field_count: int) -> Column:
    return matches(
        "line_text", f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}"
    )


def _extract_raw_fields(text: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
