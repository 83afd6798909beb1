"""Customer identity from free-text name and phone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import WHITE_SPACE, col_of, ustrip
from tillsight.settings import MISSING_TEXTS

# The white-space characters as a regular-expression class body.
_WS_CLASS = "".join(f"\\x{{{ord(ch):x}}}" for ch in WHITE_SPACE)


def _name_word(c: Column | str) -> Column:
    # First word of the letters-and-spaces residue, lower-cased; '' when the
    # name is missing, has no letters, or reads 'nan'. Each step appears once
    # in the expression tree, so the key stays cheap to generate and run.
    letters = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), f"[^A-Za-z{_WS_CLASS}]", "")
    word = F.lower(F.regexp_extract(letters, "[A-Za-z]+", 0))
    return F.regexp_replace(word, "^nan$", "")


def _phone_word(c: Column | str) -> Column:
    # Phone without surrounding white space; '' for missing, 'nan' or 'None'.
    words = "|".join(t for t in MISSING_TEXTS if t)
    return F.regexp_replace(F.coalesce(ustrip(col_of(c)), F.lit("")), f"^({words})$", "")


def first_name(c: Column | str) -> Column:
    """First word of the name after deleting everything but ASCII letters and
    white space, lower-cased; NULL when nothing is left or it reads 'nan'."""
    return F.nullif(_name_word(c), F.lit(""))


def phone_text(c: Column | str) -> Column:
    """Phone with surrounding white space removed; NULL, 'nan', 'None' and ''
    count as no phone."""
    return F.nullif(_phone_word(c), F.lit(""))


def display_text(name: Column | str, phone: Column | str) -> Column:
    """'name - phone', or whichever is present, or '' when neither is."""
    parts = F.array(_name_word(name), _phone_word(phone))
    return F.concat_ws(" - ", F.filter(parts, lambda x: x != ""))


def has_display(display: Column | str) -> Column:
    """Whether a display text identifies a customer ('' and 'unknown' do not)."""
    return ~col_of(display).isin("", "unknown")


def customer_display(name: Column | str, phone: Column | str) -> Column:
    """'name - phone', or whichever is present; NULL when neither is, or when
    the result reads 'unknown'."""
    d = display_text(name, phone)
    return F.when(has_display(d), d)


def digits_phone(c: Column | str) -> Column:
    """Last ten digits of a phone text after deleting non-digits; NULL when
    fewer than ten remain or they are all zeros (the walk-in placeholder)."""
    d = F.regexp_replace(col_of(c), "[^0-9]", "")
    last10 = F.substring(d, -10, 10)
    return F.when((F.length(d) >= 10) & (last10 != "0000000000"), last10)


def person_text(c: Column | str) -> Column:
    """Customer name lower-cased with white-space runs collapsed and stripped;
    NULL when empty or a placeholder word."""
    s = F.lower(col_of(c))
    s = F.regexp_replace(s, f"[{_WS_CLASS}]+", " ")
    s = ustrip(s)
    return F.when(~s.isin("", "nan", "none", "unknown"), s)
