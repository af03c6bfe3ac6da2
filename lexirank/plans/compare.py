"""Run a reference SQL statement with DuckDB and compare its rows with a job's.

Used by the test-suite; DuckDB is imported lazily so the library itself does not
depend on it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("lang_folders", "text_files", "text_lines", "size_scans", "file_events", "analysis_runs", "junk_substrings", "documents")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, root: str, sql: str, limit: int = 5):
    """Return ``None`` when the rows agree as multisets, else a description."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = Counter(tuple(_norm(x) for x in r) for r in spark_df.collect())
    exp = Counter(tuple(_norm(x) for x in r) for r in expected)
    if got == exp:
        return None
    only_spark = list((got - exp).elements())[:limit]
    only_sql = list((exp - got).elements())[:limit]
    return (f"rows differ: spark {sum(got.values())} vs sql {sum(exp.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
