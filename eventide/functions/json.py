"""Parsing of event JSON.

One ``from_json`` per line extracts every field the model reads and tells
whether the line is exactly one JSON object.
Leaves are declared as strings so that a number and a quoted number both
survive (a ``bigint`` leaf turns ``"7"`` into NULL); casts happen afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The event fields the loader and the model read.
EVENT_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("actor", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("login", T.StringType()),
    ])),
    T.StructField("repo", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("org", T.StructType([
        T.StructField("login", T.StringType()),
    ])),
])

# Nested objects are read as text first: a scalar in their place is odd but
# does not make the line malformed.
_ITEMS = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in EVENT_FIELDS.fields]))
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ID_ONLY = T.StructType([T.StructField("id", T.StringType())])


def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_items(text: Column) -> Column:
    """The line read as the first element of a JSON array that ends with a mark.

    Two objects on a line, or text after the object, then give another number
    of elements or no array at all.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"id":"'), _end_mark(text), F.lit('"}]')), _ITEMS, _STRICT)


def is_object(text: Column, items: Column) -> Column:
    """True when ``text`` (already stripped) is exactly one JSON object."""
    whole = (F.size(items) == 2) & (F.get(items, F.lit(1))["id"] == _end_mark(text))
    return text.startswith("{") & F.coalesce(whole, F.lit(False))


def is_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value of any kind."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _end_mark(text), F.lit('"]')), "array<string>", _STRICT)
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == _end_mark(text)), F.lit(False))


def event_fields(items: Column) -> Column:
    """Struct of the event fields from parsed items."""
    item = F.get(items, F.lit(0))
    return F.struct(*[
        (F.from_json(item[f.name], f.dataType) if isinstance(f.dataType, T.StructType) else item[f.name]).alias(f.name)
        for f in EVENT_FIELDS.fields])


def event_id_of(text: Column) -> Column:
    """The ``id`` field as text (a JSON number becomes its digits)."""
    return F.from_json(text, ID_ONLY)["id"]


def canonical_json(text: Column) -> Column:
    """A JSON value in a canonical text form: keys sorted at every level,
    no white space between tokens. Used to compare events as JSON values."""
    return F.coalesce(F.to_json(F.try_parse_json(text)), text)
