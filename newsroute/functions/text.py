"""Article text preparation, identical for training and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every maximal run of characters other than ASCII letters and digits.
NON_ALPHANUMERIC_RUN = "[^a-zA-Z0-9]+"


def clean_text(c: Column | str) -> Column:
    """Replace each run of non ASCII-alphanumeric characters by one space.

    Case is kept and nothing is trimmed, so a field that starts or ends with
    punctuation keeps a leading or trailing space.  Null stays null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, NON_ALPHANUMERIC_RUN, " ")


def compose_text(headline: Column, body: Column, trail: Column) -> Column:
    """Cleaned headline, body and trail text joined by single spaces.

    Null when any part is null: ``concat`` (unlike ``concat_ws``) never skips
    a missing field, so a message can not silently lose one.
    """
    return F.concat(clean_text(headline), F.lit(" "), clean_text(body), F.lit(" "), clean_text(trail))
