"""Text helpers for landed lines and object keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a landed line: space, tab, CR, LF, VT, FF.
LINE_WHITESPACE = " \t\r\n\x0b\x0c"

NDJSON_SUFFIX = ".ndjson"


def strip_line(c: Column) -> Column:
    """Remove leading and trailing white space from a landed line."""
    return F.btrim(c, F.lit(LINE_WHITESPACE))


def is_ndjson_key(key: Column) -> Column:
    """True for keys that end exactly in ``.ndjson`` (not ``.ndjson.part``)."""
    return key.endswith(NDJSON_SUFFIX)


def normalise_prefix(prefix: str) -> str:
    """A key prefix that matches whole path segments: ``org=a`` never matches ``org=ab``."""
    prefix = prefix or ""
    if prefix and not prefix.endswith("/"):
        prefix += "/"
    return prefix


def under_prefix(key: Column, prefix: str) -> Column:
    prefix = normalise_prefix(prefix)
    if not prefix:
        return F.lit(True)
    return key.startswith(prefix)


def org_of_key(key: Column) -> Column:
    """The ``org=`` path segment of an object key, NULL when it has none."""
    return F.nullif(F.regexp_extract(key, r"(?:^|/)org=([^/]*)/", 1), F.lit(""))


def hour_of_key(key: Column) -> Column:
    """The UTC hour that the ``year=/month=/day=/hour=`` segments of an object key name, NULL without them."""
    parts = r"(?:^|/)year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([0-9]{2})/"
    text = F.concat(F.regexp_extract(key, parts, 1), *[
        F.concat(F.lit(sep), F.regexp_extract(key, parts, i)) for i, sep in ((2, "-"), (3, "-"), (4, " "))], F.lit("Z"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HHX"))


def object_key(org: Column, landed: Column, latest_id: Column, oldest_id: Column) -> Column:
    """Landing key of one object: source, organisation, UTC hour and id range."""
    return F.concat(
        F.lit("source=github/org="), org,
        F.lit("/year="), F.date_format(landed, "yyyy"),
        F.lit("/month="), F.date_format(landed, "MM"),
        F.lit("/day="), F.date_format(landed, "dd"),
        F.lit("/hour="), F.date_format(landed, "HH"),
        F.lit("/events-latest-"), latest_id,
        F.lit("-oldest-"), oldest_id,
        F.lit(NDJSON_SUFFIX),
    )
