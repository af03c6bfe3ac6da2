"""Expressions over ``/``-separated paths relative to the corpus root.

The corpus layout is ``<language>/<subfolder>/<file name>``.  The line reader reads
only that depth and only names ending in ``.txt`` (case-sensitive) that do not start
with ``_`` or ``.``; the whole-file reader reads any name directly in
``<language>/TXT``.  Path segments are compared exactly: case, trailing spaces and
Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def segments(path: str | Column) -> Column:
    return F.split(col_(path), "/", -1)


def n_segments(path: str | Column) -> Column:
    return F.size(segments(path))


def first_segment(path: str | Column) -> Column:
    return F.element_at(segments(path), 1)


def last_segment(path: str | Column) -> Column:
    return F.element_at(segments(path), -1)


def language_of(path: str | Column) -> Column:
    """The language folder of a path, or null for a file directly under the root."""
    return F.when(n_segments(path) >= 2, first_segment(path))


def is_hidden(name: str | Column) -> Column:
    n = col_(name)
    return n.startswith("_") | n.startswith(".")


def is_line_reader_path(path: str | Column) -> Column:
    """True for ``<language>/<any subfolder>/<name>.txt`` with a visible name."""
    name = last_segment(path)
    return (n_segments(path) == 3) & name.endswith(".txt") & ~is_hidden(name)


def is_txt_folder_path(path: str | Column) -> Column:
    """True for any file directly inside ``<language>/TXT``."""
    return (n_segments(path) == 3) & (F.element_at(segments(path), 2) == F.lit("TXT"))


def misplacement_reason(path: str | Column, file_name: str | Column) -> Column:
    """Why the line reader skips a file, or null if it reads it."""
    n = n_segments(path)
    name = col_(file_name)
    return (
        F.when(n == 1, "root_level")
        .when(n == 2, "too_shallow")
        .when(n >= 4, "too_deep")
        .when(is_hidden(name), "hidden")
        .when(~name.endswith(".txt"), "not_txt")
    )


def title_and_author(path: str | Column) -> tuple[Column, Column]:
    """Title and author of a file ``<title> - <author>.txt``; both are empty for other names.

    Copies end in a number in parentheses, which counts for neither.
    """
    name = F.regexp_replace(last_segment(path), r"\.txt\z", "")
    name = F.regexp_replace(name, r" \([0-9]+\)\z", "")
    parts = r"(?s)\A(.*) - (.*)\z"
    return F.regexp_extract(name, parts, 1), F.regexp_extract(name, parts, 2)
