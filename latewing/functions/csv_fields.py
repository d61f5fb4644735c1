"""Column expressions for parsing the fields of a CSV line."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the exports.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
# Matches a quoted field, an unclosed quote running to the end of the line, or an unquoted field.
_FIELD = rf'("{_QUOTED_TEXT}"[^,]*+|"(?s:.*)|[^,]*+),'
_NUMBER_PATTERNS = {
    "int": "[0-9]++",
    "double": r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def has_unclosed_quote(fields: Column) -> Column:
    """Return true if the line is truncated inside a quoted field."""
    return F.try_element_at(fields, F.lit(-1)).rlike(rf'^"{_QUOTED_TEXT}\z')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    stripped = F.regexp_replace(field, rf'^"({_QUOTED_TEXT})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_value(field: Column) -> Column:
    """Return false if the field is a null token, quoted or unquoted."""
    return ~field.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))


def cast_fields(fields: Column, data_type: str) -> Column:
    """Cast fields to strings, ints or finite doubles. Missing or invalid values become null.

    A plain cast would also accept ``Infinity``, ``1d`` or ``0x1p3`` as numbers.
    """
    if data_type == "string":
        return F.transform(
            fields, lambda field: F.when(has_value(field), unquote(field))
        )

    pattern = f" *+[+-]?+{_NUMBER_PATTERNS[data_type]} *+"

    def parse_number(field: Column) -> Column:
        text = F.when(field.rlike(rf"^{pattern}\z"), field)
        return text.when(field.rlike(rf'^"{pattern}"\z'), unquote(field)).try_cast(
            data_type
        )

    numbers = F.transform(fields, parse_number)
    if data_type == "int":
        return numbers
    return F.transform(
        numbers, lambda value: F.when(F.abs(value) < float("inf"), value)
    )
