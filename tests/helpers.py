"""Plain-Python versions used by the tests: a line parser that follows the
feed rules one line at a time, and result normalisation."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow.parquet as pq

from medreg.schemas import NA_TOKENS

NA = set(NA_TOKENS) | {""}


def norm_rows(rows) -> list[tuple]:
    def v(x):
        if x is None:
            return "<NULL>"
        if isinstance(x, float):
            return "<NaN>" if math.isnan(x) else round(x, 9)
        if isinstance(x, (list, tuple)):
            return tuple(v(y) for y in x)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


def duck(store_dir: str, tables=("specialites", "presentations", "compositions", "generiques",
                                 "alertes", "smr", "asmr", "scrape_log")) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store_dir}/{t}.parquet')")
    return con


def read_table(store_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{store_dir}/{name}.parquet").to_pylist()


def py_parse_file(lines: list[tuple[int, bytes]], layout_len: int, encoding: str = "latin-1"):
    """Parse one file's (line_no, bytes) lines: returns dict with 'blank', 'wide'
    and 'parsed' = list of (line_no, fields, n_fields, raw)."""
    out = {"blank": [], "wide": [], "parsed": []}
    width = None
    decoded = []
    for no, raw in sorted(lines):
        text = raw.decode(encoding)
        if text.endswith("\r"):
            text = text[:-1]
        if text == "" or set(text) == {" "}:
            out["blank"].append(no)
            continue
        pieces = text.split("\t")
        if width is None:
            width = len(pieces)
        decoded.append((no, pieces, raw))
    out["width"] = width
    for no, pieces, raw in decoded:
        if len(pieces) > width:
            out["wide"].append((no, raw))
            continue
        fields = [None if (i >= len(pieces) or pieces[i] in NA) else pieces[i]
                  for i in range(layout_len)]
        out["parsed"].append((no, fields, len(pieces), raw, pieces))
    return out


def feed_files(store_dir: str) -> dict[tuple[str, str], list[tuple[int, bytes]]]:
    files: dict = {}
    for r in read_table(store_dir, "feed_lines"):
        files.setdefault((r["snapshot"], r["source_file"]), []).append((r["line_no"], r["line"]))
    return files


def lenient(text):
    """Longest numeric prefix after commas become points; 0 when none."""
    import re
    from decimal import Decimal
    if text is None:
        return None
    t = text.replace(",", ".")
    m = re.match(r"[ \t\n\x0b\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", t)
    return Decimal(m.group(1)) if m else Decimal(0)


def store_dirs(names=("sf0.01", "odd")) -> list[str]:
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]
