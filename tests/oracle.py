"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted(v.items())))
    return ("v", v)


def _plain(x):
    return bytes(x) if isinstance(x, bytearray) else x


def _key(row):
    return tuple((x is None, str(_plain(x))) for x in row)


def rows_equal(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> tuple[bool, str]:
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{ra} vs {rb}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""


def assert_matches(df, sql: str, tables_dir: str) -> None:
    cols, expected = duck_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = [tuple(_plain(x) for x in r) for r in df.collect()]
    ok, why = rows_equal(got, [tuple(_plain(x) for x in r) for r in expected])
    assert ok, why
