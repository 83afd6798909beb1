"""Mapping free-text till categories to the canonical categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.text import col_of, first_line, ustrip
from tillsight.settings import CATEGORY_RULES


def category_key(c: Column | str) -> Column:
    """The text the rules look at: stripped, lower-cased, first line only."""
    return first_line(F.lower(ustrip(col_of(c))))


def _occurs(key: Column, pattern: str) -> Column:
    # A rule pattern is a list of alternatives, each a literal or 'a.*b'
    # (a, then later b). Substring tests avoid a regular expression per rule.
    tests = []
    for alt in pattern.split("|"):
        if ".*" in alt:
            first, later = alt.split(".*", 1)
            at = F.instr(key, first)
            rest = F.substr(key, at + F.lit(len(first)))
            tests.append((at > 0) & (F.instr(rest, later) > 0))
        else:
            tests.append(key.contains(alt))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def label_of_key(key: Column | str, rules=CATEGORY_RULES) -> Column:
    """Label of the first rule whose pattern occurs in a cleaned key, else NULL."""
    key = col_of(key)
    expr = None
    for pattern, label in rules:
        cond = _occurs(key, pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def has_label(c: Column | str, rules=CATEGORY_RULES) -> Column:
    """Whether any rule matches: one regular expression over the key, cheap
    enough to run as a scan filter."""
    pattern = "|".join(p for p, _ in rules)
    return category_key(c).rlike("(?s)" + pattern)


def category_label(c: Column | str, rules=CATEGORY_RULES) -> Column:
    """Label of the first rule whose pattern occurs in the cleaned text, else NULL.

    One CASE expression evaluated in generated code; no Python runs per row.
    """
    return label_of_key(category_key(c), rules)
