"""UV decomposition against a dense numpy run of the same coordinate updates."""

import datetime as dt

import numpy as np
import pytest
from sparkmine.plans.ratings import recommendation_hits_query


def _dense(cells, n, m, rank, rounds, denominator):
    mat = np.full((n + 1, m + 1), np.nan)
    for u, i, r in cells:
        mat[u, i] = r
    obs = ~np.isnan(mat)
    U = np.ones((n + 1, rank))
    V = np.ones((rank, m + 1))
    U[0] = 0
    V[:, 0] = 0
    hist = []
    for _ in range(rounds):
        for r in range(1, n + 1):
            js = np.nonzero(obs[r])[0]
            for s in range(rank):
                den = (V[s, 1:] ** 2).sum() if denominator == "all" else (V[s, js] ** 2).sum()
                num = sum(V[s, j] * (mat[r, j] - sum(U[r, t] * V[t, j] for t in range(rank) if t != s)) for j in js)
                U[r, s] = 0.0 if den == 0 else num / den
        for j in range(1, m + 1):
            rs = np.nonzero(obs[:, j])[0]
            for s in range(rank):
                den = (U[1:, s] ** 2).sum() if denominator == "all" else (U[rs, s] ** 2).sum()
                num = sum(U[r, s] * (mat[r, j] - sum(U[r, t] * V[t, j] for t in range(rank) if t != s)) for r in rs)
                V[s, j] = 0.0 if den == 0 else num / den
        pred = U @ V
        hist.append(float(np.sqrt(np.mean((pred[obs] - mat[obs]) ** 2))))
    return U, V, hist


# Made-up ratings: user 4 and item 5 have no cells, so their factors become 0.
CELLS = [(1, 1, 4.0), (1, 2, 3.5), (1, 4, 1.0), (2, 1, 5.0), (2, 3, 2.0), (3, 2, 0.5), (3, 3, 4.5), (3, 4, 3.0),
         (5, 1, 2.5), (5, 4, 5.0)]


def test_recommendation_hits_brute_force(spark, tmp_path):
    # Made-up ratings of 12 users for 30 movies; user 12 has no early one, and a later rating of 13 replaces an early one.
    rng = np.random.default_rng(4)
    rows = []
    for number, (user, item) in enumerate((u, i) for u in range(1, 13) for i in range(1, 31) if rng.random() < 0.6):
        year = 2025 if user == 12 or rng.random() < 0.4 else 2023
        rows.append((number, user, item, float(rng.integers(1, 6)), dt.datetime(year, 5, 1, tzinfo=dt.timezone.utc)))
    rows.append((len(rows), 1, 13, 5.0, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))
    spark.createDataFrame(rows, "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, rated_at TIMESTAMP").write.parquet(str(tmp_path / "ratings.parquet"))
    spark.createDataFrame([(i,) for i in range(1, 31)], "item_id BIGINT").write.parquet(str(tmp_path / "movies.parquet"))

    latest = {(u, i): (r, at.year) for _, u, i, r, at in rows}
    train = [(u, i, r) for (u, i), (r, year) in latest.items() if year < 2024]
    seen = {(u, i) for u, i, _ in train}
    users = {u for u, _ in seen}
    liked = {(u, i) for (u, i), (r, year) in latest.items() if year >= 2024 and r >= 4 and u in users}
    U, V, _ = _dense(train, 12, 30, 2, 5, "all")
    count = {i: sum(j == i for _, j in seen) for i in range(1, 31)}
    want = {}
    for method, score in (("factors", lambda u, i: round(U[u] @ V[:, i], 9)), ("popular", lambda u, i: count[i])):
        listed = {(u, i) for u in users for i in sorted((i for i in range(1, 31) if (u, i) not in seen), key=lambda i: (-score(u, i), i))[:10]}
        want[method] = (len({u for u, _ in liked}), len(liked), len(liked & listed))
    assert {r[0]: tuple(r)[1:] for r in recommendation_hits_query(spark, str(tmp_path)).collect()} == want
