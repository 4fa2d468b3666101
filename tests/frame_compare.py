"""Row-set comparison of a Spark result with a DuckDB result."""

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return (0, None)
    if isinstance(v, float):
        return (0, None) if math.isnan(v) else (1, v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x)[1] for x in v))
    if hasattr(v, "isoformat"):
        return (1, v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    return (1, v)


def rows_of(pdf, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(v.to_pydatetime() if hasattr(v, "to_pydatetime") else v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(got_pdf, want_pdf, cols, rel=1e-9):
    """Same multiset of rows; doubles compared with a relative tolerance."""
    got, want = rows_of(got_pdf, cols), rows_of(want_pdf, cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a[1], float) or isinstance(b[1], float):
                assert a[0] == b[0] and (a[1] is None or math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-12)), (g, w)
            else:
                assert a == b, (g, w)
