"""Readers of corpora kept as folder trees, on files written by the test."""

import os
from urllib.parse import unquote

from lexirank.operators import longest
from lexirank.operators.words import tokenize
from lexirank.plans import publication, ranking
from lexirank.sources import files


def write(root, rel, data: bytes):
    path = os.path.join(root, *rel.split("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_folders_with_no_one_and_several_files(spark, tmp_path):
    root = str(tmp_path)
    write(root, "Dansk/TXT/havn.txt", "En båd, to både; \"havnefoged\" 3 gange.".encode())
    write(root, "Suomi/TXT/aamu.txt", "Aamu ja ilta\nlentokone".encode())
    write(root, "Suomi/TXT/talvi.txt", "...lumiukkokilpailu! Lumi.".encode())
    write(root, "Suomi/TXT/tyhja.txt", b"")
    os.makedirs(os.path.join(root, "Latina", "TXT"))

    assert files.read_line_files(spark, root, languages=[]).count() == 0
    assert files.read_line_files(spark, root, languages=["Latina"]).count() == 0
    one = longest.longest_word(files.read_line_files(spark, root, languages=["Dansk"]))
    assert [tuple(r) for r in one.collect()] == [("Dansk", "havnefoged", 10)]
    both = longest.rank_languages(longest.longest_word(files.read_line_files(spark, root))).orderBy("rank")
    assert [(r.language, r.word, r.length) for r in both.collect()] == [
        ("Suomi", "lumiukkokilpailu", 16), ("Dansk", "havnefoged", 10)]
    assert sorted(r.language for r in files.folder_languages(spark, root).collect()) == ["Dansk", "Suomi"]
    report = ranking.text_folder_longest_words(spark, root, exclude=["kilpailu"]).orderBy("rank")
    assert [r.line for r in report.collect()] == ["Dansk - havnefoged - 10", "Suomi - lentokone - 9"]
    assert ranking.text_folder_longest_words(spark, root, languages=[]).count() == 0


def test_layout_cases(spark, tmp_path):
    root = str(tmp_path)
    write(root, "en/TXT/a, b (1).txt", b"one two\r\nthree\rfour\n\n")
    write(root, "en/OTHER/o.txt", b"other")
    write(root, "en/top.txt", b"top")
    write(root, "en/TXT/deep/d.txt", b"deep")
    write(root, "en/TXT/U.TXT", b"upper")
    write(root, "en/TXT/desktop.ini", b"[LocalizedFileNames]")
    write(root, "en/TXT/_h.txt", b"hidden")
    write(root, "ini/TXT/desktop.ini", b"[LocalizedFileNames]")
    write(root, "Français c++ 5%/TXT/f.txt", "﻿bom".encode())
    # Latin-1 bytes that are not valid UTF-8, made up for the test.
    write(root, "bad/TXT/l.txt", "Straßenbahn".encode("latin-1"))

    lines = files.read_line_files(spark, root)
    by_lang = {}
    for r in lines.collect():
        by_lang.setdefault(r.language, []).append(r.text)
    assert sorted(by_lang) == ["Français c++ 5%", "bad", "en"]
    words = {r.word for r in tokenize(lines).collect()}
    assert {"other", "bom", "Stra", "enbahn", "three", "four"} <= words
    assert not {"top", "deep", "upper", "hidden"} & words

    whole = files.read_whole_files(spark, root)
    names = sorted(os.path.basename(r.path) for r in whole.collect())
    assert names == ["U.TXT", "a, b (1).txt", "desktop.ini", "desktop.ini", "f.txt", "l.txt"]
    assert {r.language for r in whole.collect()} == {"en", "ini", "Français c++ 5%", "bad"}


def test_publication_replaces_the_earlier_one(spark, tmp_path):
    names = ["_English ", "50% [a]*+b", "Français", "Français"]
    lines = [(name, f"{name}/TXT/a.txt", n, text) for name in names for n, text in enumerate(["one two", None, "\U00010400\U00010401 abc"])]
    schema = "language string, path string, line_no int, text string"
    out = str(tmp_path / "published")
    first = publication.publish(spark.createDataFrame(lines, schema), out)
    read = files.read_line_files(spark, first)
    assert sorted(unquote(r.language) for r in read.select("language").distinct().collect()) == sorted(names)
    assert all(len(r.path.split("/published/")[1].split("/")) == 4 and "/TXT/" in r.path for r in read.collect())
    assert [r.text for r in read.where("language LIKE '%English%'").collect()] == ["one two", "", "\U00010400\U00010401 abc"]
    second = publication.publish(spark.createDataFrame(lines[:3], schema), out)
    assert publication.current_edition(spark, out) == second != first
    assert files.read_line_files(spark, second).select("language").distinct().count() == 1
    labelled = ranking.text_folder_longest_words(spark, second, unit="utf16", labelled=True).collect()
    assert [(r.word, r.length) for r in labelled] == [("\U00010400\U00010401", 4)] and labelled[0].line.startswith("Sprache:")
