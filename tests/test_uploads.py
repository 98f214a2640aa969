"""Uploaded result files: header audit, path patterns, and record parsing against a plain CSV reader."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import types as T

from foldboard import jobs
from foldboard.schema import ALLOWED_COLUMNS, COLUMN_TYPES
from foldboard.sources import tables


def brute_force(lines: pd.DataFrame):
    """Parse each file with Python's csv module, file by file, the way the loader is specified."""
    out = {}
    for path, g in lines.groupby("file_path"):
        g = g.drop_duplicates(["line_no"]).sort_values("line_no")
        texts, nos = g["line"].tolist(), g["line_no"].tolist()
        header = texts[0].split(",") if nos[0] == 1 else None
        if header is None or any(h not in ALLOWED_COLUMNS for h in header):
            continue
        i = 1
        while i < len(texts):
            start, buf, quotes, j = nos[i], texts[i], texts[i].count('"'), i
            while quotes % 2 and j + 1 < len(texts):
                j += 1
                buf += "\n" + texts[j]
                quotes += texts[j].count('"')
            i = j + 1
            if quotes % 2 or (j == i - 1 and buf == "" and start == nos[i - 1]):
                continue
            row = next(csv.reader(io.StringIO(buf), strict=False))
            if len(row) != len(header):
                continue
            record, bad = {}, False
            for name in ALLOWED_COLUMNS:
                v = row[header.index(name)] if name in header else None
                dtype = COLUMN_TYPES[name]
                if isinstance(dtype, (T.StringType, T.TimestampNTZType)):
                    record[name] = None if v in (None, "") else v
                elif v is None or v.strip().lower() in ("", "nan", "na"):
                    record[name] = None
                else:
                    try:
                        d = float(v.strip())
                    except ValueError:
                        bad = True
                        break
                    record[name] = int(d) if isinstance(dtype, (T.IntegerType, T.LongType)) else d
            if not bad:
                out[(path, start)] = record
    return out


def test_loader_matches_brute_force(spark, sf001, odd):
    for base in (sf001, odd):
        expected = brute_force(pd.read_parquet(f"{base}/result_lines.parquet"))
        got = {(r.file_path, r.line_no): r for r in jobs.load_result_uploads(spark, base).collect()}
        assert set(got) == set(expected)
        for key, rec in expected.items():
            row = got[key]
            for name in ("task", "framework", "fold", "result", "info", "models_count", "params"):
                assert row[name] == rec[name] or (isinstance(rec[name], float) and abs(row[name] - rec[name]) < 1e-12)


def made_up_lines(spark):
    """Three small files invented for the test: quoting, a multi-line field, a blank line,
    an unreadable number, a short record, an unclosed quote and a file with a column that is not allowed."""
    files = {
        "/up/a/results.csv": [
            "task,framework,fold,result,info,params",
            'iris,Alpha,0,0.9,,"{\'a\': 1, \'b\': ""x""}"',
            'iris,Alpha,1,nan,"Traceback:',
            '  at line 3',
            'ValueError: bad",{}',
            "",
            "iris,Alpha,2,abc,,{}",
            "iris,Alpha,3",
            "iris,Alpha,4,12.0,,{}",
            'iris,Alpha,5,1.0,"never closed,{}',
            "iris,Alpha,6,1.0,,{}",
        ],
        "/up/b/results.csv": ["framework,task,fold,result,notes", "Beta,wine,0,0.5,hello"],
        "/up/c/results.csv": ["fold,task,framework,result", "1.9,wine,Gamma,-3"],
    }
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
