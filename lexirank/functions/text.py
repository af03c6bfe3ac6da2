"""Tokenising and word-measuring expressions.

A word is a maximal run of characters of Unicode general category L (letters,
including those above U+FFFF).  Everything else separates words: digits, ``_``,
apostrophes, hyphens, combining marks, format characters such as the soft hyphen,
zero-width space and byte-order mark, punctuation and white space.  There is no
case folding, normalisation or segmentation of scripts written without spaces.
All expressions are built-in Spark SQL, so they run inside whole-stage code
generation (higher-order array functions are interpreted but stay in the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters (Java regex syntax, compiled once per task).
WORD_PATTERN = r"\p{L}+"

# A line counts as blank when it is null, empty or only white space.
BLANK_PATTERN = r"^\s*$"

# A maximal run of one repeated code point.
SAME_CHAR_RUN_PATTERN = r"((.)\2*)"

# Two characters of UTF-8 text decoded as Latin-1: `Ã` followed by a byte value
# in U+0080..U+00BF.
MOJIBAKE_PATTERN = "Ã[\u0080-¿]"

REPLACEMENT_CHAR = "�"
BYTE_ORDER_MARK = "﻿"

LENGTH_UNITS = ("codepoint", "utf16")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: str | Column) -> Column:
    """Array of the words of ``text`` in order; null text gives a null array."""
    return F.regexp_extract_all(col_(text), F.lit(WORD_PATTERN), 0)


def utf16_length(word: str | Column) -> Column:
    """Number of UTF-16 code units: code points plus those above U+FFFF."""
    return (F.octet_length(F.encode(col_(word), "UTF-16BE")) / 2).cast("int")


def word_length(word: str | Column, unit: str | Column = "codepoint") -> Column:
    """Length of a word in code points, or in UTF-16 code units for ``"utf16"``.

    ``unit`` may be a column (one unit per row), in which case null means code
    points.
    """
    w = col_(word)
    if isinstance(unit, Column):
        return F.when(unit == F.lit("utf16"), utf16_length(w)).otherwise(F.length(w).cast("int"))
    if unit == "codepoint":
        return F.length(w).cast("int")
    if unit == "utf16":
        return utf16_length(w)
    raise ValueError(f"unknown length unit {unit!r}; expected one of {LENGTH_UNITS}")


def without_substrings(arr: Column, substrings) -> Column:
    """Drop array elements that contain any of the literal ``substrings``."""
    subs = [s for s in dict.fromkeys(substrings) if s is not None]
    if not subs:
        return arr

    def keep(w: Column) -> Column:
        hit = F.lit(False)
        for s in subs:
            hit = hit | w.contains(F.lit(s))
        return ~hit

    return F.filter(arr, keep)


def longest_in_array(arr: Column, unit: str | Column = "codepoint") -> Column:
    """The longest element of a word array as ``struct(neg_length, word)``.

    Ties go to the smallest word in code-point (UTF-8 binary) order, so the result
    is deterministic.  Null or empty arrays give null.  Taking the minimum of this
    struct again over many rows (``F.min``) combines per-row winners exactly.
    """
    return F.array_min(
        F.transform(arr, lambda w: F.struct((-word_length(w, unit)).alias("neg_length"), w.alias("word")))
    )


def first_longest_in_array(arr: Column, unit: str | Column = "codepoint") -> Column:
    """The first longest element as ``struct(neg_length, pos, word)``."""
    return F.array_min(
        F.transform(
            arr,
            lambda w, i: F.struct(
                (-word_length(w, unit)).alias("neg_length"), i.alias("pos"), w.alias("word")
            ),
        )
    )


def is_blank(text: str | Column) -> Column:
    t = col_(text)
    return t.isNull() | t.rlike(BLANK_PATTERN)


def nfc(text: str | Column) -> Column:
    """Unicode NFC form, computed in the JVM by the ICU normaliser bundled with Spark."""
    t = col_(text)
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), t, F.lit(False))
    )


def strip_white_space(text: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(text), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


def fold_name(name: str | Column) -> Column:
    """Folder-name key that ignores Unicode form, surrounding white space and case."""
    return F.lower(strip_white_space(nfc(name)))
