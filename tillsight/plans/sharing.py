"""Sales lines for people outside the company, without names and phones."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import digits_phone, person_text
from tillsight.settings import RAW_COLUMNS

BLOCK = 64  # bytes that SHA-256 takes in at a time


def hmac_sha256(message: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of a binary or text column, from built-in functions."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def shareable_sales_lines(raw: DataFrame, secret: str) -> DataFrame:
    """Every raw line without customer name and phone, with ``customer_token``.

    The token stands for the line's phone or, without one, for its person, and is NULL
    when it has neither. It depends only on that and on ``secret``, so lines exported
    later get the same tokens, and nobody without the secret can compute one. Spark
    shows values derived from the secret in plans and event logs: keep these private.
    """
    if not secret:
        raise ValueError("a secret is needed, or anyone could compute the tokens")
    phone, person = digits_phone("customerMobile"), person_text("customerName")
    who = F.coalesce(F.concat(F.lit("phone:"), phone), F.concat(F.lit("person:"), person))
    kept = [c for c in RAW_COLUMNS if c not in ("customerName", "customerMobile")]
    return raw.select(*kept, hmac_sha256(who, secret).alias("customer_token"))
