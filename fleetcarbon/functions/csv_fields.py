"""Strict parsing of individual CSV lines.

Spark's `from_csv` silently repairs malformed quoting and requires a schema up front. An audit needs to
report malformed quoting and read the column names from each file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    trimmed = F.trim(F.when(field.startswith('"'), unquoted).otherwise(field))
    return F.when(trimmed != "", trimmed)


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted, trimmed values, with null for empty fields.

    Returns null for the whole line if a quote is unterminated or text follows a closing quote.
    """
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(is_well_formed, F.transform(fields, _parse_field))


def get_value_by_header(values: Column, header: Column, col_name: str) -> Column:
    """Return the value for the first header field matching `col_name` (case-insensitive), or null."""
    position = F.array_position(
        F.transform(header, lambda entry: F.lower(entry)), col_name.lower()
    )
    return F.get(values, (position - 1).cast("int"))


def parse_unsigned_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))
