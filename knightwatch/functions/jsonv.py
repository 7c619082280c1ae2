"""JSON field access for loosely typed payloads, via Spark's VARIANT type.

Each payload is parsed once (``try_parse_json``); fields are then read with
``variant_get``. Unlike reading into a fixed schema, this keeps the JSON
type of each value, so an absent key, a JSON null, a boolean, a number and
numeric text can all be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)\z"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; null when the text is not valid JSON."""
    return F.try_parse_json(text)


def get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name: OBJECT<..>, ARRAY<..>, STRING, BOOLEAN, BIGINT, ...;
    VOID for a JSON null, SQL null for an absent key."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(_NUMERIC_KINDS), F.lit(False))


def present(v: Column) -> Column:
    """True if the key exists, even with a JSON null value."""
    return kind(v).isNotNull()


def text(v: Column) -> Column:
    """The value as text: strings unquoted, other values as JSON."""
    return F.try_variant_get(v, "$", "string")


def number(v: Column) -> Column:
    """A double from a JSON number or from numeric text (trimmed); else null.

    Booleans, blanks, 'none', 'null', 'nan' and other text give null.
    """
    s = F.trim(text(v))
    from_text = F.when((kind(v) == "STRING") & s.rlike(NUMERIC_TEXT), s.try_cast("double"))
    value = F.when(is_number(v), F.try_variant_get(v, "$", "double")).otherwise(from_text)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def json_number(v: Column) -> Column:
    """A double only from a JSON number (numeric text does not count)."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))
