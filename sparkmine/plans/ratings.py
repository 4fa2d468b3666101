"""Rating-matrix jobs: current cells, matrix summaries and UV factorization.

Cells come from the rating event table (latest event per user and movie) or
from raw rating lines (latest line per user and movie). The matrix is n x m
with n the largest user id and m the largest catalog movie id; cells of
movies above m are dropped. Factorization defaults: rank 2, five rounds,
every factor starting at 1. The hold-out split puts cells decided before
2024-01-01 UTC in training and the rest in test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import factorize as fz
from sparkmine.functions.text import utc_instant
from sparkmine.operators.similar import similar_items
from sparkmine.session import cut_lineage, scratch_path, table
from sparkmine.sources import ratings as src

RANK = 2
ROUNDS = 5
HOLDOUT_START = "2024-01-01 00:00:00"
TOP_K = 10
LIKED = 4
RANKS = (1, 2, 3, 4)


def rating_cells(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int, int]:
    """``(cells, n, m)``: current cells bounded to the catalog, with the matrix dimensions."""
    events = table(spark, data_dir, "ratings")
    n = events.agg(F.max("user_id")).first()[0]
    m = table(spark, data_dir, "movies").agg(F.max("item_id")).first()[0]
    cells = src.latest_ratings(events).where(F.col("item_id").between(1, m) & (F.col("user_id") >= 1))
    return cells, int(n), int(m)


def latest_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.latest_ratings(table(spark, data_dir, "ratings"))


def rating_matrix_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, n, m = rating_cells(spark, data_dir)
    return cells.agg(F.count(F.lit(1)).alias("observed"), F.avg("rating").alias("mean_rating")).select(
        F.lit(n).cast("bigint").alias("n_users"), F.lit(m).cast("bigint").alias("n_items"), "observed",
        (F.col("observed") / F.lit(float(n) * float(m))).alias("density"), "mean_rating",
    )


def movie_rating_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = src.latest_ratings(table(spark, data_dir, "ratings"))
    stats = cells.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    movies = table(spark, data_dir, "movies").select("item_id", "title")
    return movies.join(stats, "item_id", "left").select(
        "item_id", "title", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"), "mean_rating"
    )


def ones_baseline_rmse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, _, _ = rating_cells(spark, data_dir)
    return cells.agg(
        F.count(F.lit(1)).alias("observed"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(float(RANK)), 2))).alias("rmse"),
    )


def uv_user_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, n, m = rating_cells(spark, data_dir)
    users = fz.init_factors(spark, n, "user_id", "u", RANK)
    items = fz.init_factors(spark, m, "item_id", "v", RANK)
    return fz.update_users(cells, users, items, RANK, m)


def uv_item_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, n, m = rating_cells(spark, data_dir)
    users = fz.init_factors(spark, n, "user_id", "u", RANK)
    items = fz.init_factors(spark, m, "item_id", "v", RANK)
    users = fz.update_users(cells, users, items, RANK, m)
    return fz.update_items(cells, users, items, RANK, n)


def uv_factorize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE per round; every round's factor tables are kept under the checkpoint folder."""
    cells, n, m = rating_cells(spark, data_dir)
    return fz.uv_decompose(cells, n, m, RANK, ROUNDS, denominator="all", state_dir=scratch_path(spark, "uv_factors")).history


def uv_factorize_observed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`uv_factorize_query`, with denominators over observed cells only."""
    cells, n, m = rating_cells(spark, data_dir)
    return fz.uv_decompose(cells, n, m, RANK, ROUNDS, denominator="observed", state_dir=scratch_path(spark, "uv_factors")).history


def uv_predictions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, n, m = rating_cells(spark, data_dir)
    fit = fz.uv_decompose(cells, n, m, RANK, ROUNDS)
    scored = fz.predict(cells.select("user_id", "item_id", "rating"), fit.users, fit.items, RANK, n, m)
    return scored.select("user_id", "item_id", "rating", "prediction", "residual")


def _split(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test cells."""
    cut = utc_instant(HOLDOUT_START, dict(cells.dtypes)["rated_at"])
    train = cells.where(F.col("rated_at") < cut).select("user_id", "item_id", "rating")
    return train, cells.where(F.col("rated_at") >= cut).select("user_id", "item_id", "rating")


def _holdout(spark: SparkSession, data_dir: str, ranks) -> DataFrame:
    cells, n, m = rating_cells(spark, data_dir)
    train, test = map(cut_lineage, _split(cells))
    if n > fz.BROADCAST_ROWS["user_id"]:
        scored = [cut_lineage(fz.by_user(part)) for part in (train, test)]
    else:
        scored = [train, test]
    rows = []
    for f in ranks:
        fit = fz.uv_decompose(train, n, m, f, ROUNDS)
        tr, te = (fz.rmse(fz.predict(part, fit.users, fit.items, f, n, m)).first() for part in scored)
        rows.append((f, int(tr["n"]), int(te["n"]), tr["rmse"], te["rmse"]))
    return spark.createDataFrame(
        rows, "rank INT, n_train BIGINT, n_test BIGINT, train_rmse DOUBLE, test_rmse DOUBLE"
    )


def uv_holdout_rmse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, (RANK,)).select("n_train", "n_test", "train_rmse", "test_rmse")


def uv_rank_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, RANKS).select("rank", "train_rmse", "test_rmse")


def uv_top_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, n, m = rating_cells(spark, data_dir)
    fit = fz.uv_decompose(cells, n, m, RANK, ROUNDS)
    return fz.top_unrated_items(cells, fit.users, fit.items, RANK, TOP_K)


def recommendation_hits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many movies that users liked later were on their lists, by fitted factors and by popularity.

    Lists come from the training cells; a later rating of at least ``LIKED``
    counts as liked. Users without training cells have no list and are left out.
    """
    cells, n, m = rating_cells(spark, data_dir)
    train, test = map(cut_lineage, _split(cells))
    liked = test.where(F.col("rating") >= LIKED).join(train.select("user_id").distinct(), "user_id", "left_semi")
    fit = fz.uv_decompose(train, n, m, RANK, ROUNDS)
    by_factors = fz.list_hits(fz.top_unrated_items(train, fit.users, fit.items, RANK, TOP_K, decimals=9), liked)
    by_count = fz.list_hits(fz.top_popular_items(train, n, m, TOP_K), liked)
    return by_factors.select(F.lit("factors").alias("method"), "*").unionByName(by_count.select(F.lit("popular").alias("method"), "*"))


def similar_movies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies that users rated most alike, for every movie."""
    return similar_items(src.latest_ratings(table(spark, data_dir, "ratings")), TOP_K)


def parse_rating_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.parse_rating_lines(table(spark, data_dir, "rating_lines"))


def rating_line_cells(spark: SparkSession, lines: DataFrame, m: int) -> tuple[DataFrame, int]:
    """Cells of raw rating lines for items 1..m, and n = the largest kept user id."""
    parsed = src.parsed_rating_lines(lines).where(
        (F.col("user_id") >= 1) & F.col("item_id").between(1, m)
    )
    n = parsed.agg(F.max("user_id")).first()[0]
    cells = src.latest_lines(parsed).where(~F.isnan("rating"))
    return cells, int(n or 0)


def uv_job(spark: SparkSession, lines: DataFrame, m: int, state_dir: str | None = None,
           stop_after: int | None = None) -> fz.UVResult | None:
    """Factorizes the matrix of raw rating lines; prints RMSE per round with 4 decimals."""
    cells, n = rating_line_cells(spark, lines, m)
    fit = fz.uv_decompose(cells, n, m, RANK, ROUNDS, state_dir=state_dir, stop_after=stop_after)
    if fit is not None:
        for row in fit.history.orderBy("iteration").collect():
            print(f"{row['rmse']:.4f}")
    return fit


def _catalog_size(spark: SparkSession, data_dir: str) -> int:
    return int(table(spark, data_dir, "movies").agg(F.max("item_id")).first()[0])


def uv_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "rating_lines")
    return uv_job(spark, lines, _catalog_size(spark, data_dir), state_dir=scratch_path(spark, "uv_factors")).history


def uv_job_factors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted factors of all users and movies: ``side, id, f1, f2``."""
    fit = uv_job(spark, table(spark, data_dir, "rating_lines"), _catalog_size(spark, data_dir))
    users = fit.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), F.col("u1").alias("f1"), F.col("u2").alias("f2"))
    return users.unionByName(fit.items.select(F.lit("item").alias("side"), F.col("item_id").alias("id"), F.col("v1").alias("f1"), F.col("v2").alias("f2")))


def uv_job_restart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs two rounds, stops, then resumes from the saved factors to the end."""
    lines = table(spark, data_dir, "rating_lines")
    m = _catalog_size(spark, data_dir)
    state = scratch_path(spark, "uv_job_state")
    uv_job(spark, lines, m, state_dir=state, stop_after=2)
    return uv_job(spark, lines, m, state_dir=state).history


def ratings_upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges update cells into stored cells: ``user_id, item_id, rating, source``.

    An update replaces or inserts its cell (``source = 'lines'``); a NaN
    update deletes it; other stored cells stay (their ``source`` is kept,
    ``'ratings'`` when absent). Merging the result again with the same updates
    gives the same rows.
    """
    if "source" not in stored.columns:
        stored = stored.withColumn("source", F.lit("ratings"))
    s = stored.select("user_id", "item_id", F.col("rating").alias("s_rating"), F.col("source").alias("s_source"))
    u = updates.select("user_id", "item_id", F.col("rating").alias("u_rating"), F.lit(True).alias("_upd"))
    j = s.join(u, ["user_id", "item_id"], "full_outer")
    merged = j.select(
        "user_id", "item_id",
        F.when(F.col("_upd"), F.col("u_rating")).otherwise(F.col("s_rating")).alias("rating"),
        F.when(F.col("_upd"), F.lit("lines")).otherwise(F.col("s_source")).alias("source"),
    )
    return merged.where(~F.isnan("rating"))


def ratings_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the raw rating lines into the current cells and writes the merged table."""
    stored = src.latest_ratings(table(spark, data_dir, "ratings")).select("user_id", "item_id", "rating")
    parsed = src.parsed_rating_lines(table(spark, data_dir, "rating_lines")).where(
        (F.col("user_id") >= 1) & (F.col("item_id") >= 1)
    )
    updates = src.latest_lines(parsed)
    out = scratch_path(spark, "ratings_table")
    ratings_upsert(stored, updates).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB, tables as views) ------------------------------------------------------
# Each statement states what the query above returns, as an independent test of it.

CELLS_CTE = """
decided AS (
  SELECT user_id, item_id,
         arg_max_null({'rating': rating, 'rated_at': rated_at}, (rated_at, rating_id)) AS w
  FROM ratings GROUP BY user_id, item_id
),
cells AS (
  SELECT user_id, item_id, w.rating AS rating, w.rated_at AS rated_at FROM decided
  WHERE w.rating IS NOT NULL AND NOT isnan(w.rating)
),
dims AS (SELECT (SELECT max(user_id) FROM ratings) AS n, (SELECT max(item_id) FROM movies) AS m),
kept AS (SELECT * FROM cells WHERE item_id BETWEEN 1 AND (SELECT m FROM dims) AND user_id >= 1)
"""

LATEST_RATINGS_SQL = f"WITH {CELLS_CTE} SELECT user_id, item_id, rating, rated_at FROM cells"

RATING_MATRIX_SUMMARY_SQL = f"""WITH {CELLS_CTE}
SELECT (SELECT n FROM dims) AS n_users, (SELECT m FROM dims) AS n_items, count(*) AS observed,
       count(*) / ((SELECT n FROM dims) * (SELECT m FROM dims))::DOUBLE AS density, avg(rating) AS mean_rating
FROM kept"""

MOVIE_RATING_STATS_SQL = f"""WITH {CELLS_CTE}
SELECT mv.item_id, mv.title, count(c.rating) AS n_ratings, avg(c.rating) AS mean_rating
FROM movies mv LEFT JOIN cells c ON c.item_id = mv.item_id
GROUP BY mv.item_id, mv.title"""

ONES_BASELINE_RMSE_SQL = f"""WITH {CELLS_CTE}
SELECT count(*) AS observed, sqrt(avg((rating - 2) * (rating - 2))) AS rmse FROM kept"""

UV_USER_SWEEP_SQL = f"""WITH {CELLS_CTE},
first AS (
  SELECT r.range AS user_id, coalesce(sum(k.rating - 1), 0) / (SELECT m FROM dims) AS u1
  FROM range(1, (SELECT n FROM dims) + 1) r LEFT JOIN kept k ON k.user_id = r.range
  GROUP BY r.range
)
SELECT f.user_id, f.u1, coalesce(sum(k.rating - f.u1), 0) / (SELECT m FROM dims) AS u2
FROM first f LEFT JOIN kept k ON k.user_id = f.user_id
GROUP BY f.user_id, f.u1"""

PARSE_RATING_LINES_SQL = """
WITH f AS (SELECT line_id, string_split(line, ',') AS p FROM rating_lines),
ok AS (
  SELECT line_id, CAST(trim(p[1]) AS BIGINT) AS user_id, CAST(trim(p[2]) AS BIGINT) AS item_id,
         CASE WHEN lower(trim(p[3])) = 'nan' THEN 'NaN'::DOUBLE ELSE CAST(trim(p[3]) AS DOUBLE) END AS rating
  FROM f
  WHERE len(p) >= 3 AND p[1] <> 'userId'
    AND regexp_full_match(trim(p[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+')
    AND regexp_full_match(trim(p[3]), '[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])')
),
win AS (
  SELECT user_id, item_id, arg_max(rating, line_id) AS rating, max(line_id) AS line_id
  FROM ok WHERE user_id >= 1 AND item_id >= 1 GROUP BY user_id, item_id
)
SELECT user_id, item_id, rating, line_id FROM win WHERE NOT isnan(rating)"""

SIMILAR_MOVIES_SQL = f"""WITH {CELLS_CTE},
rated AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM cells),
lengths AS (SELECT item_id, sqrt(sum(d * d)) AS length FROM rated GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS similar_id, sum(a.d * b.d) AS dot, count(*) AS n_common
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
scored AS (
  SELECT p.item_id, p.similar_id, round(p.dot / (x.length * y.length), 9) AS similarity, p.n_common
  FROM pairs p JOIN lengths x ON x.item_id = p.item_id JOIN lengths y ON y.item_id = p.similar_id
  WHERE x.length > 0 AND y.length > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id) AS position, similar_id, similarity, n_common
FROM scored WHERE similarity > 0 QUALIFY position <= 10"""
