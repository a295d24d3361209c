"""CSV ingest against Python's csv module, and export round trips under a size cap."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import gzip
import io
import os

from pyspark.sql import functions as F

from permitflow.sources import csv_files
from permitflow.sources.csv_files import export_csv_parts, ingest_csv, ingest_csv_bodies, read_csv_parts
from permitflow.sources.schemas import RAW_COLUMNS, RAW_TEXT_COLUMNS
from rows import raw_frame, raw_row

HEADER = ",".join(RAW_TEXT_COLUMNS)


def _record(**kw):
    r = raw_row(**kw)[:20]
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(["" if v is None else v for v in r])
    return out.getvalue()


def _bodies():
    # Made-up export files: quoting, embedded line breaks, multi-byte text,
    # CR LF line ends, blank fields, a record cut short and a header-only file.
    a = "\n".join(
        [
            HEADER,
            _record(job_s1_no="1", street_name='12 "A" STREET, REAR'),
            _record(job_s1_no="2", job_status_descrp="LINE ONE\nLINE TWO"),
            _record(job_s1_no="3", street_name="MÜHLENWEG PLACE", house_no=" 12 1/2"),
            "4,100000004,A2,R",
            _record(job_s1_no=None, initial_cost="  "),
        ]
    ) + "\n"
    b = "\r\n".join([HEADER, _record(job_s1_no="5", job_status_descrp="X\r\nY"), _record(job_s1_no="6")]) + "\r\n"
    c = HEADER + "\n"
    return [("a.csv", a), ("b.csv", b), ("c.csv", c)]


def _python_parse(bodies):
    good, bad = [], 0
    for name, body in bodies:
        recs = list(csv.reader(io.StringIO(body, newline="")))
        header = recs[0]
        for rec in recs[1:]:
            if len(rec) != 20:
                bad += 1
                continue
            row = dict(zip(header, rec))
            good.append(tuple((row[c] or None) for c in RAW_TEXT_COLUMNS) + (name,))
    return sorted(good, key=repr), bad


def test_ingest_bodies_matches_python_csv(spark):
    bodies = _bodies()
    files = spark.createDataFrame(bodies, "file_name string, body string")
    got = ingest_csv_bodies(files, "2024-07-01 00:00:00")
    rows = sorted(
        (tuple(r[c] for c in RAW_TEXT_COLUMNS) + (r["source_file"],) for r in got.accepted.collect()), key=repr
    )
    want, bad = _python_parse(bodies)
    assert rows == want
    assert got.quarantined.count() == bad == 1
    assert {r["load_timestamp"] for r in got.accepted.collect()} == {dt.datetime(2024, 7, 1)}


def test_ingest_table_bodies_matches_python_csv(spark, data_dir):
    files = spark.read.parquet(os.path.join(data_dir, "odd", "filing_csv_files.parquet"))
    got = ingest_csv_bodies(files, "2024-07-01 00:00:00")
    rows = sorted(
        (tuple(r[c] for c in RAW_TEXT_COLUMNS) + (r["source_file"],) for r in got.accepted.collect()), key=repr
    )
    want, bad = _python_parse([(r["file_name"], r["body"]) for r in files.collect()])
    assert rows == want
    assert got.quarantined.count() == bad


def test_ingest_files(spark, scratch):
    for name, body in _bodies():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(body)
    got = ingest_csv(spark, os.path.join(scratch, "*.csv"), "2024-07-01 00:00:00")
    want, bad = _python_parse(_bodies())
    assert got.accepted.count() == len(want)
    assert got.quarantined.count() == bad


def test_export_parts_hold_cap_and_round_trip(spark, scratch):
    rows = [raw_row(job_s1_no=str(i), street_name=("WIDE " * 40) if i == 3 else f"ST {i}, \"Q\"\nNEXT") for i in range(40)]
    rows.append(raw_row(job_s1_no="99", borough="", house_no=None, load_timestamp=None))
    df = raw_frame(spark, rows).repartition(3)
    cap = 1500
    path = os.path.join(scratch, "parts")
    export_csv_parts(df, path, cap)
    parts = sorted(glob.glob(os.path.join(path, "*.csv.gz")))
    assert len(parts) > 3
    header = ",".join(RAW_COLUMNS)
    for p in parts:
        text = gzip.open(p, "rt", encoding="utf-8", newline="").read()
        assert text.startswith(header + "\n")
        recs = list(csv.reader(io.StringIO(text, newline="")))[1:]
        est = len(header.encode()) + 1 + sum(len(",".join(r).encode()) + 1 for r in recs)
        assert est <= cap or len(recs) == 1
    back = read_csv_parts(spark, path)
    want = df.select(
        *[
            F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "load_timestamp" else F.nullif(F.col(c), F.lit("")).alias(c)
            for c in RAW_COLUMNS
        ]
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_last_record_needs_no_line_end(spark):
    files = spark.createDataFrame([("a", "x,y\n1,2\n3,4"), ("b", "x,y\r\n5,6\r\n"), ("c", "x,y"), ("d", "")], "file_name string, body string")
    found = csv_files.ingest_csv_bodies(files, columns=["x", "y"])
    assert sorted((r.x, r.y) for r in found.accepted.collect()) == [("1", "2"), ("3", "4"), ("5", "6")]
    assert found.quarantined.collect() == []


def test_one_wide_row_does_not_multiply_the_parts(spark, scratch):
    usual = [raw_row(job_s1_no=str(i)) for i in range(400)]
    df = raw_frame(spark, [*usual, raw_row(job_s1_no="wide", street_name="W" * 20_000), raw_row(job_s1_no="wider", street_name="W" * 50_000)]).coalesce(1)
    export_csv_parts(df, os.path.join(scratch, "parts"), 60_000)
    assert len(glob.glob(os.path.join(scratch, "parts", "*.csv.gz"))) <= 10
    assert read_csv_parts(spark, os.path.join(scratch, "parts")).count() == 402


def test_columns_follow_each_files_header(spark, scratch):
    names = [RAW_TEXT_COLUMNS[1], RAW_TEXT_COLUMNS[0], *RAW_TEXT_COLUMNS[2:]]
    for name, header in (("right", HEADER), ("swapped", ",".join(names)), ("unknown", HEADER.replace("borough", "district"))):
        with open(os.path.join(scratch, f"{name}.csv"), "w") as f:
            f.write(header + "\n" + _record(job_s1_no="7", job_no="8"))
    found = ingest_csv(spark, os.path.join(scratch, "*.csv"))
    assert {(os.path.basename(r.source_file), r.job_s1_no, r.job_no) for r in found.accepted.collect()} == {("right.csv", "7", "8"), ("swapped.csv", "8", "7")}
    assert [os.path.basename(r.source_file) for r in found.quarantined.collect()] == ["unknown.csv"]


def test_malformed_text_is_kept(spark):
    """Made-up records that break the quoting rules: all their text is in quarantine, none in the rows."""
    bodies = {
        "unclosed": ('x,y\n1,2\n"3,4\n5,6\n', [("1", "2")], ['"3,4\n5,6']),
        "stray quote": ('x,y\n12" pipe,3"\n"a"b,1\n7,8\n', [("7", "8")], ['12" pipe,3"', '"a"b,1']),
        "lone carriage return": ("x,y\r\na\rb,c\r\n", [("a\rb", "c")], []),
        "empty line": ("x,y\n\n1,2\n", [("1", "2")], [""]),
        "field count": ("x,y\n1\n1,2,3\n", [], ["1", "1,2,3"]),
    }
    files = spark.createDataFrame([(name, body) for name, (body, _, _) in bodies.items()], "file_name string, body string")
    found = ingest_csv_bodies(files, columns=["x", "y"])
    rows, kept = ({name: [] for name in bodies} for _ in range(2))
    for r in found.accepted.collect():
        rows[r.source_file].append((r.x, r.y))
    for r in found.quarantined.orderBy("record_no").collect():
        kept[r.source_file].append(r.record)
    assert rows == {name: want for name, (_, want, _) in bodies.items()}
    assert kept == {name: want for name, (_, _, want) in bodies.items()}
