"""Column expressions for parsing semicolon-delimited files.

Spark's CSV reader applies one encoding and one column order to every file in a scan. Landed
reports differ in both, so these expressions detect them from each file's header, in a single scan.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagoa.functions.text import is_blank, map_lookup, strip

# Character replacements that normalise a lower-cased header into a column name.
_NAME_REPLACEMENTS = {
    " ": "_",
    "-": "_",
    "á": "a",
    "ã": "a",
    "ç": "c",
    "é": "e",
    "ê": "e",
    "í": "i",
    "ó": "o",
    "ô": "o",
    "ú": "u",
}

# Matches a field and its trailing delimiter. An unmatched quote is treated as literal text.
_FIELD_PATTERN = r'((?:[^;"]++|"[^"]*+"|")*+);'


def first_line(content: Column) -> Column:
    """Return the bytes of a file up to and including its first line feed."""
    line = F.substring_index(content.cast("string"), "\n", 1)
    return F.substring(content, 1, F.octet_length(line) + 1)


def is_utf8(content: Column) -> Column:
    """Check whether a file's first line is valid UTF-8. If not, the file is treated as Latin-1."""
    return F.is_valid_utf8(F.substring_index(content.cast("string"), "\n", 1))


def decode_lines(content: Column) -> Column:
    """Decode a file and split it on LF or CRLF. Invalid UTF-8 bytes become U+FFFD."""
    text = F.when(
        is_utf8(content), F.make_valid_utf8(content.cast("string"))
    ).otherwise(F.decode(content, "ISO-8859-1"))
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def is_data_line(line: Column) -> Column:
    return line.contains(";") | ~is_blank(line)


def split_fields(line: Column) -> Column:
    """Split a line on semicolons outside double quotes and unquote each field."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ";")
    )


def parse_header(line: Column) -> Column:
    """Split a header line into fields, dropping any byte-order mark. Return null if it is blank."""
    text = F.regexp_replace(line, "\\A\ufeff", "")
    return F.when(~is_blank(text), split_fields(text))


def column_name(header: Column, column_mapping: Mapping[str, str]) -> Column:
    """Map a header to its column name by exact match, falling back to the normalised header."""
    normalised = F.translate(
        F.lower(strip(header)),
        "".join(_NAME_REPLACEMENTS),
        "".join(_NAME_REPLACEMENTS.values()),
    )
    return F.coalesce(map_lookup(header, column_mapping), normalised)


def _unquote(field: Column) -> Column:
    is_quoted = (
        field.startswith('"') & field.endswith('"') & (F.octet_length(field) > 1)
    )
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
