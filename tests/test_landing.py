"""Landed export files: discovery, encoding choice, header mapping and CSV parsing.

The parser is checked against Python's csv module as a brute-force reading
of the same bytes, on the landed files of the test tables and on files made
up here with awkward quoting.
"""

from __future__ import annotations

import csv
import datetime
import io

import pytest

from fundscope.functions.parsing import normalize_name
from fundscope.sources import landing

NAMES = ["ks-2016.csv", "ks-2018.csv"]


def manifest(spark):
    return spark.createDataFrame([("KS-2016.csv", 2016), ("ks-2018.csv", 2018)],
                                 "file_name string, snapshot_year bigint")


def files(spark, entries):
    t = datetime.datetime(2018, 1, 1)
    return spark.createDataFrame([(p, t, bytearray(c)) for p, c in entries],
                                 "path string, modified_at timestamp_ntz, content binary")


def brute_force(content: bytes, year: int) -> tuple[list[str], list[list[str]]]:
    try:
        text = content.decode("latin-1") if year == 2016 else content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]


# Made-up campaign lines for the test, with quoting that CSV readers find hard.
HEADER_2016 = "ID ,name ,state ,usd pledged ,,\n"
BODY_2016 = ('1,"Lamp, ""Deluxe""",failed,5,,\n'
             '2,"Two\nlines",successful,7,,\n'
             '\n'
             '3,  spaced  ,NA,,,\n'
             '4,Caf\xe9,failed,1,,\n')
HEADER_2018 = "ID_,name,state,usd pledged,usd_goal_real\n"
BODY_2018 = '5,Zürich ★,failed,3,10\n6,"",successful,,\n'


def made_up(spark):
    return files(spark, [
        ("land/a/ks-2016.CSV", (HEADER_2016 + BODY_2016).encode("latin-1")),
        ("land/b/KS-2018.csv", (HEADER_2018 + BODY_2018).encode("utf-8")),
        ("land/b/late/ks-2018.csv", (HEADER_2018 + "7,Bad \xff byte,failed,1,2\n").encode("latin-1")),
        ("land/notes.csv", b"note,value\nx,y\n"),
    ])


def test_discovery_matches_names_without_case(spark):
    got = sorted((r["path"], r["snapshot_year"]) for r in
                 landing.snapshot_discovery(made_up(spark), manifest(spark)).collect())
    assert got == [("land/a/ks-2016.CSV", 2016), ("land/b/KS-2018.csv", 2018), ("land/b/late/ks-2018.csv", 2018)]


def test_no_export_file_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        landing.snapshot_discovery(files(spark, [("x/notes.csv", b"a\n")]), manifest(spark))


def test_path_listed_twice_counts_once(spark):
    twice = files(spark, [("l/ks-2018.csv", b"ID,name\n1,a\n"), ("l/ks-2018.csv", b"ID,name\n1,a\n")])
    assert landing.snapshot_discovery(twice, manifest(spark)).count() == 1


def test_encoding_per_whole_file(spark):
    got = {r["path"]: (r["invalid_utf8"], r["encoding"]) for r in
           landing.encoding_detection(made_up(spark), manifest(spark)).collect()}
    assert got["land/a/ks-2016.CSV"] == (True, "ISO-8859-1")
    assert got["land/b/KS-2018.csv"] == (False, "UTF-8")
    assert got["land/b/late/ks-2018.csv"] == (True, "ISO-8859-1")


def test_header_mapping(spark):
    got = {(r["path"], r["position"]): (r["raw_name"], r["column_name"], r["kept"]) for r in
           landing.header_mapping(made_up(spark), manifest(spark)).collect()}
    assert got[("land/a/ks-2016.CSV", 0)] == ("ID ", "id", True)
    assert got[("land/a/ks-2016.CSV", 3)] == ("usd pledged ", "usd_pledged", True)
    assert got[("land/a/ks-2016.CSV", 4)] == ("", None, False)
    assert got[("land/b/KS-2018.csv", 0)] == ("ID_", "id", True)


def test_records_match_python_csv(spark):
    df = made_up(spark)
    rows = landing.read_landing_exports(df, manifest(spark)).collect()
    for path, content in [(r["path"], bytes(r["content"])) for r in df.collect()]:
        if path.endswith("notes.csv"):
            continue
        year = 2016 if "2016" in path else 2018
        header, body = brute_force(content, year)
        names = [normalize_name(h) for h in header]
        if "id" not in names:
            names = ["id" if n == "id_" else n for n in names]
        want = sorted(tuple(None if v in ("", "NA") else v for v, n in zip(rec, names)
                            if n and not n.startswith("unnamed")) for rec in body)
        kept = [n for n in names if n and not n.startswith("unnamed")]
        got = sorted(tuple(r[n] for n in kept) for r in rows if r["path"] == path)
        assert got == want, path


def test_landed_test_tables_match_python_csv(spark, sf001):
    df = landing.landed_files(spark, sf001)
    found = landing.snapshot_discovery(df, landing.export_manifest(spark, sf001)).collect()
    rows = landing.read_landing_exports(df, landing.export_manifest(spark, sf001))
    contents = {r["path"]: bytes(r["content"]) for r in df.collect()}
    for f in found:
        header, body = brute_force(contents[f["path"]], f["snapshot_year"])
        got = rows.where(rows.path == f["path"]).count()
        assert got == len(body)
        first = rows.where(rows.path == f["path"]).where(rows.id == body[0][0]).first()
        assert first is not None and first["name"] == (body[0][1] or None)


def test_record_longer_than_header_is_an_error(spark):
    bad = files(spark, [("l/ks-2018.csv", b"ID,name\n1,a,extra\n")])
    with pytest.raises(Exception):
        landing.read_landing_exports(bad, manifest(spark)).collect()


def test_per_file_backfill(spark):
    df = files(spark, [
        ("l/ks-2018.csv", b"ID,currency,goal,usd pledged,usd_goal_real,usd_pledged_real\n1,USD,10,4,,\n2,EUR,10,4,,\n"),
        ("m/ks-2018.csv", b"ID,currency,goal,usd pledged,usd_goal_real,usd_pledged_real\n3,USD,10,4,12,\n4,USD,10,4,,5\n"),
    ])
    got = {r["id"]: (r["usd_goal_real"], r["usd_pledged_real"]) for r in
           landing.landing_raw(df, manifest(spark)).collect()}
    assert got == {"1": ("10", "4"), "2": (None, None), "3": ("12", None), "4": (None, "5")}


def test_folder_of_files_reads_like_the_table(spark, outdir):
    import os
    df = made_up(spark)
    for r in df.collect():
        path = os.path.join(outdir, "drop", r["path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(bytes(r["content"]))
    from_folder = landing.landed_folder(spark, f"{outdir}/drop")
    got = landing.read_landing_exports(from_folder, manifest(spark)).drop("path")
    want = landing.read_landing_exports(df, manifest(spark)).drop("path")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_awkward_files_match_python_csv(spark):
    # Made-up files with stray quotes, a blank first line and unusual headers.
    content = ('\n\r\nID\xa0,a.b,name\n1,12" vinyl,x\n2,7" and 10",y\n3,"q"r"s,"a, ""b"""\r\n'
               '4,"two\r\nlines",\n5, "no",z\n6,,""\n').encode()
    rows = landing.read_landing_exports(files(spark, [("l/ks-2018.csv", content)]), manifest(spark))
    _, body = brute_force(content, 2018)
    got = sorted(tuple(r[c] or "" for c in ("id", "a.b", "name")) for r in rows.collect())
    assert got == sorted(map(tuple, body)) and len(got) == 6
    assert landing.landing_raw(files(spark, [("l/ks-2018.csv", content)]), manifest(spark)).count() == 6


def test_counting_rows_also_finds_long_records(spark):
    bad = files(spark, [("l/ks-2018.csv", b"ID,name\n1,a,extra\n")])
    with pytest.raises(Exception, match="more fields than the header"):
        landing.read_landing_exports(bad, manifest(spark)).count()
