"""Run one named job over a folder of corpus tables and print or save its rows.

    python -m lexirank JOB TABLES_FOLDER [--output FOLDER] [--show N]
    python -m lexirank text_folder FOLDER [--languages NAME ...] [--exclude TEXT ...] [--unit utf16] [--labelled]

``text_folder`` ranks the longest words of text files, ``<language>/<subfolder>/<name>.txt``.

The session's ``spark.checkpoint.dir`` must name a folder all executors reach;
jobs that write (reports, snapshots, streams) put their outputs under it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .functions.text import LENGTH_UNITS
from .plans.catalog import JOBS
from .plans.ranking import text_folder_longest_words
from .session import RECOMMENDED_CONF

TEXT_FOLDER = "text_folder"


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="lexirank", description=__doc__.splitlines()[0])
    ap.add_argument("job", choices=[*sorted(JOBS), TEXT_FOLDER])
    ap.add_argument("folder", help="folder of tables, or of language folders for text_folder")
    ap.add_argument("--languages", nargs="*", help="text_folder: language folders to read (default: all)")
    ap.add_argument("--exclude", nargs="*", default=[], help="text_folder: ignore words that contain any of these")
    ap.add_argument("--unit", choices=LENGTH_UNITS, default="codepoint", help="text_folder: what lengths count")
    ap.add_argument("--labelled", action="store_true", help="text_folder: unordered lines with German labels")
    ap.add_argument("--output", help="write the result rows as Parquet to this folder")
    ap.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"lexirank-{args.job}").getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if args.job == TEXT_FOLDER:
        df = text_folder_longest_words(spark, args.folder, args.languages, args.exclude, args.unit, args.labelled)
    else:
        df = JOBS[args.job](spark, args.folder)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
