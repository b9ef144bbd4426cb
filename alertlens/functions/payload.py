"""Bytes and JSON of bus records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from alertlens.schemas import ALERT_JSON, CORRUPT_COLUMN


def utf8_text(col: Column) -> Column:
    """Bytes decoded as UTF-8; each invalid sequence becomes U+FFFD, null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def is_utf8(col: Column) -> Column:
    """True when the bytes are null or valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(col.cast("string")), F.lit(True))


def parse_alert_json(text: Column) -> Column:
    """Parse a JSON object into the alert struct.

    Members of other names are ignored, missing ones are null, and numbers
    given for a string member keep their digits. A value that is not exactly one
    JSON object gives null. The parser ignores what follows a value, so the text is
    read as the first of two elements of an array. The second names a checksum of
    the text, which shows that the array didn't end inside it. The checks see the
    parsed array through a lambda, so that each text is parsed once.
    """
    mark = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"id":"'), mark, F.lit('"}]')), ArrayType(ALERT_JSON),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                          "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    alert = F.transform(F.array(parsed), lambda p: F.when((F.size(p) == 2) & (F.get(p, 1)["id"] == mark), F.get(p, 0)))
    return F.when(text.rlike(r"}\s*\z"), F.get(alert, 0))


def encode_json(*cols: str) -> Column:
    """A JSON object of the given string columns with keys in sorted order.

    Null members are left out, which is how the collector writes its records.
    """
    return F.to_json(F.struct(*[F.col(c) for c in sorted(cols)]))


def utf8_bytes(col: Column) -> Column:
    """String to UTF-8 bytes."""
    return col.cast("binary")
