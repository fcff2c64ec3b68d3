"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("issues", "uploads", "branch_list", "task_schedule", "batch_deletions", "feed_files", "feed_cells", "scores")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("", None)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_result, duck_result, rel: float = 1e-9):
    scols, srows = spark_result
    dcols, drows = duck_result
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a, b = normalized(srows), normalized(drows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va[0] == "f" and vb[0] == "f" and isinstance(va[1], float) and isinstance(vb[1], float):
                assert math.isclose(va[1], vb[1], rel_tol=rel, abs_tol=1e-6), f"{ra} vs {rb}"
            else:
                assert va == vb, f"row differs:\n spark  {ra}\n duckdb {rb}"
