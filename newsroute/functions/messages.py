"""The topic message format: UTF-8 ``id|text|code``.

Producers write the id in decimal, the cleaned text as is and the class code
as a whole number.  The scorer splits on every pipe and reads the first three
fields; later fields are ignored, so a fourth field added by a newer producer
does not break older scorers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsroute.functions.numbers import finite_number, whole_number

MESSAGE_REJECT_NULL = "null_value"
MESSAGE_REJECT_INVALID_UTF8 = "invalid_utf8"
MESSAGE_REJECT_TOO_FEW_FIELDS = "too_few_fields"


def encode_key(message_id: Column) -> Column:
    """Message key: the id in decimal as UTF-8 bytes."""
    return F.encode(message_id.cast("string"), "UTF-8")


def encode_message(message_id: Column, text: Column, code: Column) -> Column:
    """Message value ``id|text|code`` as UTF-8 bytes; null if any part is null."""
    return F.encode(
        F.concat(message_id.cast("string"), F.lit("|"), text, F.lit("|"), code.cast("bigint").cast("string")),
        "UTF-8",
    )


def decode_message(value: Column) -> Column:
    """Decode a message value into ``struct<id, text, label, reason>``.

    ``reason`` is null for an accepted record; rejected records carry null
    id, text and label.  An accepted record may still have a null id or label
    when that field is not a number.
    """
    s = value.cast("string")
    parts = F.split(s, r"\|", -1)
    reason = (
        F.when(value.isNull(), F.lit(MESSAGE_REJECT_NULL))
        .when(~F.is_valid_utf8(s), F.lit(MESSAGE_REJECT_INVALID_UTF8))
        .when(F.size(parts) < 3, F.lit(MESSAGE_REJECT_TOO_FEW_FIELDS))
    )
    ok = reason.isNull()
    return F.struct(
        F.when(ok, whole_number(F.get(parts, 0))).alias("id"),
        F.when(ok, F.get(parts, 1)).alias("text"),
        F.when(ok, finite_number(F.get(parts, 2))).alias("label"),
        reason.alias("reason"),
    )
