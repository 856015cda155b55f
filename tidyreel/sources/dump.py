r"""Read and write tab-separated dump files in the SQL ``COPY`` text format.

There is no header. A field that is exactly ``\N`` is null, tabs and line breaks are escaped with a
backslash, and the line ``\.`` marks the end of a file's data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidyreel.functions.logic import first_matching_label
from tidyreel.functions.text import null_unless_matches
from tidyreel.sources.folders import Folder
from tidyreel.sources.scratch import materialize

END_MARKER = r"\."
NULL_MARKER = r"\N"

# Size of the ID range that monotonically_increasing_id() reserves for each partition.
_ROWS_PER_PARTITION = 2**33

# Maps each control character to the letter in its backslash escape sequence.
_CONTROL_ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ARRAY_ELEMENT_PATTERN = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"|[^,{}"\\]++'

# The pattern that a field of each type must match after unescaping.
_TYPE_PATTERNS = {
    IntegerType: r"-?[0-9]+",
    LongType: r"-?[0-9]+",
    BooleanType: r"[tf]",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
    BinaryType: r"\\x(?:[0-9a-fA-F]{2})*+",
    ArrayType: rf"\{{(?:(?:{_ARRAY_ELEMENT_PATTERN})(?:,(?:{_ARRAY_ELEMENT_PATTERN}))*+)?\}}",
}


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Keep the numbered lines that precede each file's first end marker."""
    file_key = ["folder", "file_id"]
    markers = lines.filter(F.col("line_text") == END_MARKER)
    first_markers = materialize(
        markers.groupBy(*file_key).agg(F.min("line_no").alias("end_no"))
    )
    return (
        lines.join(first_markers, file_key, "left")
        .filter("end_no IS NULL OR line_no < end_no")
        .drop("end_no")
    )


def parse_dump_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a typed ``record`` and a ``problem`` message (null if valid).

    A line is valid if it has one field per column, each field parses as its column's type, and no
    required column is null.
    """
    record_fields = []
    error_conditions = {
        f"expected {len(schema)} fields": F.size("fields") != len(schema)
    }
    for index, column in enumerate(schema):
        field = f"get(fields, {index})"
        record_fields.append(
            _try_cast_field(F.expr(field), column.dataType).alias(column.name)
        )
        needs_value = f"{field} IS NOT NULL" if column.nullable else "true"
        error_conditions[f"bad {column.name}"] = F.expr(
            f"record.{column.name} IS NULL AND {needs_value}"
        )

    parsed = (
        lines.withColumn("fields", _decode_fields(F.col("line_text")))
        .withColumn("record", F.struct(record_fields))
        .withColumn(
            "outcome",
            F.struct("record", first_matching_label(error_conditions).alias("problem")),
        )
    )
    # Use a generator to block predicate pushdown. A filter pushed through a plain projection would
    # split the line again for every field it references.
    return parsed.select(*lines.columns, F.inline(F.array("outcome")))


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records of the lines that parsed without errors."""
    return parsed.filter("problem IS NULL").select("record.*")


def format_dump_lines(rows: DataFrame) -> DataFrame:
    """Serialize each row to a ``line_text`` that round-trips through `parse_dump_lines`."""
    null_marker = F.lit(NULL_MARKER)
    fields = [
        F.coalesce(_format_value(rows[field.name], field.dataType), null_marker)
        for field in rows.schema
    ]
    return rows.select(F.concat_ws("\t", *fields).alias("line_text"))


def write_dump(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to a new folder, as one complete dump file per partition."""
    lines = format_dump_lines(rows).withColumn(
        "position", F.monotonically_increasing_id()
    )
    # Emit the end marker from each partition's first row, then sort it last within the partition.
    is_first = F.col("position") % _ROWS_PER_PARTITION == 0
    end_flags = F.when(is_first, F.lit([False, True])).otherwise(F.lit([False]))
    with_markers = lines.withColumn(
        "is_end", F.explode(end_flags)
    ).sortWithinPartitions("is_end")
    text = F.when(F.col("is_end"), END_MARKER).otherwise(F.col("line_text"))
    with_markers.select(text).write.option("maxRecordsPerFile", 0).text(folder)
    # Spark writes the first partition's file even if it has no rows, and it still needs a marker.
    Folder(rows.sparkSession, folder).fill_empty_files(
        "part-00000-*", f"{END_MARKER}\n"
    )


def _decode_fields(line: Column) -> Column:
    fields = F.split(line, "\t")
    return F.when(line.contains("\\"), F.transform(fields, _decode_field)).otherwise(
        fields
    )


def _decode_field(field: Column) -> Column:
    text = field
    for character, letter in _CONTROL_ESCAPES.items():
        # The letter is escaped only if an odd number of backslashes precedes it.
        text = F.regexp_replace(
            text, rf"(?<!\\)((?:\\\\)*+)\\{letter}", f"$1{character}"
        )
    return F.when(~field.contains("\\"), field).when(
        field != NULL_MARKER, _unescape(text)
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a decoded field to ``data_type``, returning null if the value is invalid."""
    match data_type:
        case StringType():
            return text
        case DecimalType(scale=scale):
            fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
            return null_unless_matches(text, f"-?[0-9]+{fraction}").try_cast(data_type)
        case BinaryType():
            return F.unhex(
                F.substr(
                    null_unless_matches(text, _TYPE_PATTERNS[BinaryType]), F.lit(3)
                )
            )
        case ArrayType(elementType=StringType()):
            literal = null_unless_matches(text, _TYPE_PATTERNS[ArrayType])
            elements = F.regexp_extract_all(literal, F.lit(_ARRAY_ELEMENT_PATTERN), 0)
            return F.transform(elements, _parse_array_element)
        case (
            IntegerType() | LongType() | BooleanType() | DateType() | TimestampNTZType()
        ):
            return null_unless_matches(text, _TYPE_PATTERNS[type(data_type)]).try_cast(
                data_type
            )
    raise TypeError(f"dump files cannot hold {data_type.simpleString()}")


def _parse_array_element(element: Column) -> Column:
    unquoted = _unescape(F.substring(element, 2, F.length(element) - 2))
    return F.when(element.startswith('"'), unquoted).when(element != "NULL", element)


def _format_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return _escape(value)
        case BooleanType():
            return F.when(value, "t").when(~value, "f")
        case BinaryType():
            return F.concat(F.lit(r"\\x"), F.lower(F.hex(value)))
        case ArrayType(elementType=StringType()):
            elements = F.array_join(
                F.transform(value, _format_array_element), ",", "NULL"
            )
            return _escape(F.concat(F.lit("{"), elements, F.lit("}")))
        case (
            IntegerType() | LongType() | DecimalType() | DateType() | TimestampNTZType()
        ):
            return value.cast("string")
    raise TypeError(f"dump files cannot hold {data_type.simpleString()}")


def _format_array_element(element: Column) -> Column:
    needs_quotes = element.rlike(r'\A(?i:null)?\z|[\s,{}"\\]')
    quoted = F.concat(
        F.lit('"'), F.regexp_replace(element, r'["\\]', r"\\$0"), F.lit('"')
    )
    return F.when(needs_quotes, quoted).otherwise(element)


def _escape(text: Column) -> Column:
    for character, letter in {"\\": "\\", **_CONTROL_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(f"\\{letter}"))
    return text
