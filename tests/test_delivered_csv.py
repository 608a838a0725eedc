"""The delivered-line parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime
import re

from hedonic.sources.delivered_csv import CSV_NAMES, loaded_rows, parse_lines
from hedonic.sources.tables import SALE_CSV_COLUMNS, read_table

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _split(body: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in body:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _clean(f: str):
    t = f.strip(" \t")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1].replace('""', '"')
    return t or None


def _fits(v, kind) -> bool:
    if kind == "double":
        return bool(DEC.match(v))
    if not INT.match(v):
        return False
    lim = 2 ** 31 if kind == "int" else 2 ** 63
    return -lim <= int(v) < lim


def _expected_status(line: str):
    body = line[:-1] if line.endswith("\r") else line
    if body.strip(" \t") == "":
        return "skipped", None
    f = [_clean(x) for x in _split(body)]
    if len(f) == 21 and all(v is not None and v.lower() == h for v, h in zip(f, CSV_NAMES)):
        return "skipped", None
    if len(f) != 21:
        return "rejected", "field_count"
    if f[0] is None or not _fits(f[0], "bigint"):
        return "rejected", "bad_id"
    d = f[1]
    try:
        ok = d is not None and re.match(r"^[0-9]{8}T000000$", d) and datetime.date(int(d[:4]), int(d[4:6]), int(d[6:8]))
    except ValueError:
        ok = False
    if not ok:
        return "rejected", "bad_date"
    kinds = {"int": "int", "double": "double"}
    for v, (_, t) in list(zip(f, SALE_CSV_COLUMNS))[2:]:
        if v is not None and not _fits(v, kinds[t.simpleString()]):
            return "rejected", "bad_value"
    return "valid", None


def test_parser_agrees_with_plain_python(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.01", "sale_csv_lines")
    got = {(r.file_name, r.line_no): (r.status, r.reason)
           for r in parse_lines(lines).select("file_name", "line_no", "status", "reason").collect()}
    for r in lines.collect():
        assert got[(r.file_name, r.line_no)] == _expected_status(r.line), r.line[:200]


def test_made_up_lines(spark):
    # Lines made up for the test: quoting, blanks, headers and broken values.
    header = ",".join(f'"{c.upper()}"' for c in CSV_NAMES)
    good = '7000000001,20140601T000000,4.25e+05,3,"1.5",1000,5000,1,0,0,3,7,1000,0,1990,0,98001,47.5,-122.2,1000,5000\r'
    rows = [("f", 1, header), ("f", 2, good), ("f", 3, "   \t"), ("f", 4, good.replace("\r", "")),
            ("f", 5, good.replace("20140601", "20141301")), ("f", 6, good.replace("7000000001", "x")),
            ("f", 7, good.replace(',3,"1.5"', ',three,"1.5"')), ("f", 8, 'a,"b,c'),
            ("g", 1, good.replace(",1000,5000,1,", ', "1,000" ,5000,1,'))]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): (r.status, r.reason) for r in parse_lines(df).collect()}
    assert got == {("f", 1): ("skipped", None), ("f", 2): ("valid", None), ("f", 3): ("skipped", None),
                   ("f", 4): ("valid", None), ("f", 5): ("rejected", "bad_date"),
                   ("f", 6): ("rejected", "bad_id"), ("f", 7): ("rejected", "bad_value"),
                   ("f", 8): ("rejected", "field_count"), ("g", 1): ("rejected", "bad_value")}
    kept = loaded_rows(parse_lines(df)).collect()
    assert [(r.file_name, r.line_no, r.price) for r in kept] == [("f", 2, 425000.0)]
