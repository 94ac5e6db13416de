"""Column expressions shared by batch and streaming jobs.

All of them are built from Spark SQL functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from newsroute.functions.messages import (
    MESSAGE_REJECT_INVALID_UTF8,
    MESSAGE_REJECT_NULL,
    MESSAGE_REJECT_TOO_FEW_FIELDS,
    decode_message,
    encode_key,
    encode_message,
)
from newsroute.functions.numbers import finite_number, whole_code, whole_number
from newsroute.functions.text import clean_text, compose_text
from newsroute.functions.time import parse_instant, utc_day_number, utc_midnight

__all__ = [
    "MESSAGE_REJECT_INVALID_UTF8",
    "MESSAGE_REJECT_NULL",
    "MESSAGE_REJECT_TOO_FEW_FIELDS",
    "clean_text",
    "compose_text",
    "decode_message",
    "encode_key",
    "encode_message",
    "finite_number",
    "parse_instant",
    "utc_day_number",
    "utc_midnight",
    "whole_code",
    "whole_number",
]
