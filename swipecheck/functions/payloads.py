"""Base64 record payloads of trigger envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64: groups of four from A-Z a-z 0-9 + /, '=' padding at the end only.
BASE64_PATTERN = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_base64_text(value: Column) -> Column:
    """Decode standard base64 to UTF-8 text; null if not base64 or not valid UTF-8."""
    ok = F.coalesce(value.rlike(BASE64_PATTERN), F.lit(False))
    return F.when(ok, F.try_validate_utf8(F.unbase64(value).cast("string")))


def encode_base64_text(text: Column) -> Column:
    """UTF-8 text to base64 on one line."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
