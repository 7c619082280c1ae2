"""Column expressions for PGN game text: tags, cleaned header values, labels.

All are native Spark expressions, so they run inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag block is the run of "[Name "value"]" lines at the top of a record, after any
# white space and byte order mark; the movetext is whatever follows it.
_SPLIT_RE = r'(?s)^[\s\uFEFF]*((?:[ \t]*\[[^\n]*\][ \t]*(?:\r?\n|$))*)(.*)$'
_TAG_RE = r'(?m)^[ \t]*\[([A-Za-z0-9_]+)[ \t]+"(.*)"[ \t]*\][ \t]*\r?$'


def tag_block(pgn: Column) -> Column:
    return F.regexp_extract(pgn, _SPLIT_RE, 1)


def movetext(pgn: Column) -> Column:
    """Everything after the tag block, without white space at either end."""
    return F.regexp_replace(F.regexp_extract(pgn, _SPLIT_RE, 2), r"^\s+|\s+\z", "")


def tag_entries(block: Column) -> Column:
    """array<struct<k, v>> of the tags in file order (repeats kept)."""
    names = F.regexp_extract_all(block, F.lit(_TAG_RE), 1)
    values = F.regexp_extract_all(block, F.lit(_TAG_RE), 2)
    return F.arrays_zip(names.alias("k"), values.alias("v"))


def tag(entries: Column, name: str) -> Column:
    """Raw value of a tag, the last occurrence winning; null if absent."""
    last = F.try_element_at(F.filter(entries, lambda e: e["k"] == F.lit(name)), F.lit(-1))
    return last["v"]


def digits_int(value: Column) -> Column:
    """The value as an int if it is only ASCII digits, else null."""
    return F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("int"))


def game_date(value: Column) -> Column:
    """year.month.day with one- or two-digit month and day; null if unreal."""
    return F.when(
        value.rlike(r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}\z"),
        F.try_to_date(value, "yyyy.M.d"),
    )


def base_seconds(time_control: Column) -> Column:
    """Digits before the first '+' of a time control, else null."""
    return digits_int(F.substring_index(time_control, "+", 1))


def result_label(result: Column) -> Column:
    return (
        F.when(result == "1-0", "white_win")
        .when(result == "0-1", "black_win")
        .when(result == "1/2-1/2", "draw")
        .otherwise("unknown")
    )


def site_id(site: Column) -> Column:
    """Last path segment of Site once trailing slashes are removed."""
    trimmed = F.regexp_replace(site, "/+$", "")
    return F.when(site.isNull() | (site == ""), None).otherwise(F.substring_index(trimmed, "/", -1))


def is_url(site: Column) -> Column:
    return F.coalesce(site.startswith("http://") | site.startswith("https://"), F.lit(False))


def archive_month(archive_file: Column) -> Column:
    """YYYY-MM taken from a file name ending in YYYY-MM.pgn.zst."""
    return F.regexp_extract(archive_file, r"([0-9]{4}-[0-9]{2})\.pgn(\.zst)?$", 1)
