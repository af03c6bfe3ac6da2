"""Tokenising and word measures on hand-made rows, including awkward Unicode."""

import pytest

from lexirank.functions import paths
from lexirank.functions import text as tx

CASES = [
    ("don't re-enter", ["don", "t", "re", "enter"]),
    ("abc123def_ghi", ["abc", "def", "ghi"]),
    ("\u00bbGr\u00f6\u00dfe\u00ab\u2014na\u00efve", ["Gr\u00f6\u00dfe", "na\u00efve"]),
    ("e\u0301cole", ["e", "cole"]),
    ("hy\u00adphen", ["hy", "phen"]),
    ("zero\u200bwidth", ["zero", "width"]),
    ("\ufeffbom", ["bom"]),
    ("\U0001d400\U0001d401c", ["\U0001d400\U0001d401c"]),
    ("\u6f22\u5b57\u304b\u306a\u3001\u6587", ["\u6f22\u5b57\u304b\u306a", "\u6587"]),
    ("a\u2026\u2026b [LocalizedFileNames]", ["a", "b", "LocalizedFileNames"]),
    ("Word word", ["Word", "word"]),
    ("...lead", ["lead"]),
    ("123 !!", []),
    ("", []),
    (None, None),
]


def test_words(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, text string")
    got = {r.i: r.w for r in df.select("i", tx.words("text").alias("w")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_lengths(spark):
    df = spark.createDataFrame([("\U0001d400\U0001d401c",), ("abc",), ("\u00e9",)], "w string")
    rows = df.select(tx.word_length("w").alias("cp"), tx.word_length("w", "utf16").alias("u16")).collect()
    assert [(r.cp, r.u16) for r in rows] == [(3, 5), (3, 3), (1, 1)]
    with pytest.raises(ValueError):
        tx.word_length("w", "bytes")


def test_nfc_and_fold(spark):
    df = spark.createDataFrame([("e\u0301cole",), (" English ",), (None,)], "t string")
    rows = df.select(tx.nfc("t").alias("n"), tx.fold_name("t").alias("f")).collect()
    assert rows[0].n == "\u00e9cole"
    assert rows[1].f == "english"
    assert rows[2].n is None


def test_longest_in_array_tie_rule(spark):
    df = spark.createDataFrame([("zebra apple mango",), ("",), (None,)], "t string")
    rows = df.select(tx.longest_in_array(tx.words("t")).alias("b")).collect()
    assert (rows[0].b.neg_length, rows[0].b.word) == (-5, "apple")
    assert rows[1].b is None and rows[2].b is None


def test_path_layout(spark):
    cases = [
        ("en/TXT/a.txt", True, True, None),
        ("en/OTHER/o.txt", True, False, None),
        ("en/top.txt", False, False, "too_shallow"),
        ("en/TXT/deep/d.txt", False, False, "too_deep"),
        ("en/TXT/U.TXT", False, True, "not_txt"),
        ("en/TXT/_h.txt", False, True, "hidden"),
        ("en/TXT/.d.txt", False, True, "hidden"),
        ("root.txt", False, False, "root_level"),
        ("en/TXT/desktop.ini", False, True, "not_txt"),
    ]
    df = spark.createDataFrame([(p,) for p, *_ in cases], "p string")
    rows = df.select(
        paths.is_line_reader_path("p").alias("lr"), paths.is_txt_folder_path("p").alias("tf"),
        paths.misplacement_reason("p", paths.last_segment("p")).alias("why"),
    ).collect()
    assert [(r.lr, r.tf, r.why) for r in rows] == [tuple(c[1:]) for c in cases]
