"""Text helpers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as the inside of a character class.
_WHITESPACE_CHARS = r"\s\x1c-\x1f\x85\p{Z}"


def quoted(name: str) -> str:
    """A column name that is taken literally, even with dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column) -> Column:
    return ~text.rlike(f"[^{_WHITESPACE_CHARS}]")


def strip(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"\A[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+\z", ""
    )


def base_name(path: Column | str) -> Column:
    """What follows the last slash of a path, or all of it."""
    return F.substring_index(path, "/", -1)


def is_n_digits(text: Column, count: int) -> Column:
    """Whether the text is exactly `count` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{{count}}}\z")


def map_lookup(key: Column, entries: Mapping[str, str]) -> Column:
    """The entry for `key`, or null: a short, fixed lookup that needs no join."""
    table = F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
    return F.try_element_at(table, key)


def lookup_group(value: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """The name of the group that lists `value`, or null."""
    return map_lookup(
        value, {member: name for name, members in groups.items() for member in members}
    )
