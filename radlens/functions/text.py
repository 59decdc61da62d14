"""Text matching on impressions and dictated reports, with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlens.functions.util import as_col

# Terms that mark a critical finding in an impression, matched as
# case-insensitive substrings ("embol" covers embolus and embolism).
CRITICAL_TERMS = (
    "haemorrhage", "hemorrhage", "pneumothorax", "embol",
    "intraperitoneal air", "aneurysm", "occlusion", "fracture",
)

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def mentions_any(col: str | Column, terms=CRITICAL_TERMS) -> Column:
    """TRUE when the lower-cased text contains any lower-cased term; NULL for NULL text."""
    text = F.lower(as_col(col))
    hit = None
    for term in terms:
        cond = F.contains(text, F.lit(term.lower()))
        hit = cond if hit is None else (hit | cond)
    return hit


def count_mentions(col: str | Column, term: str) -> Column:
    """Non-overlapping, left-to-right occurrences of ``term`` in the text, ignoring case."""
    if not term:
        raise ValueError("term must be a non-empty string")
    text = F.lower(as_col(col))
    needle = term.lower()
    removed = F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("int")


def words(col: str | Column) -> Column:
    """Lower-cased words (maximal runs of letters) as an array; empty for NULL text."""
    return F.coalesce(
        F.transform(F.regexp_extract_all(as_col(col), F.lit(WORD_PATTERN), 0), F.lower),
        F.array().cast("array<string>"))


def with_previous(array: str) -> Column:
    """Array column ``array`` of strings as array<struct<value, previous>>; the first has no previous value."""
    values = F.col(array)
    before = F.slice(F.concat(F.array(F.lit(None).cast("string")), values), F.lit(1), F.size(values))
    return F.arrays_zip(values, before).cast("array<struct<value:string,previous:string>>")
