"""Basket mining jobs over the purchase export and raw basket lines.

Constants: the PCY hash is ``(31*i + 17*j) mod 100003``; pair and item
thresholds are one percent of baskets rounded up; itemset mining uses half a
percent of baskets compared in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import utc_month
from sparkmine.operators import itemsets as its
from sparkmine.operators import sketches
from sparkmine.operators.rules import association_rules, suggestions
from sparkmine.operators.sequences import frequent_sequences, repurchases
from sparkmine.session import cut_lineage, scratch_path, table
from sparkmine.sinks.text import metric_text, write_candidates, write_itemsets
from sparkmine.sources.baskets import (
    basket_quarantine,
    baskets_from_purchases,
    parse_basket_lines,
)
from sparkmine.sources.lines import read_text_lines

HASH_A = 31
HASH_B = 17
N_BUCKETS = 100003
PAIR_FRACTION = 0.01
ITEMSET_FRACTION = 0.005
STORE_FRACTION = 0.02
RULE_CONFIDENCE = 0.5
SEQUENCE_FRACTION = 0.05
SON_CHUNKS = 8
CHUNK_BASKETS = 20_000  # that one task mines


def purchase_baskets(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return baskets_from_purchases(table(spark, data_dir, "purchases"), carry)


def _pcy(baskets: DataFrame, positional: bool = False) -> its.PcyResult:
    s = its.relative_threshold(baskets, PAIR_FRACTION, rounding="ceil")
    return its.pcy(baskets, HASH_A, HASH_B, N_BUCKETS, s, positional=positional)


# Purchase-table queries ------------------------------------------------------------------


def item_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.item_counts(purchase_baskets(spark, data_dir))


def frequent_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir)
    return its.frequent_items(b, its.relative_threshold(b, PAIR_FRACTION, "ceil"))


def pair_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.pair_counts(purchase_baskets(spark, data_dir))


def bucket_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.bucket_counts(purchase_baskets(spark, data_dir), HASH_A, HASH_B, N_BUCKETS)


def frequent_bucket_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pcy(purchase_baskets(spark, data_dir)).bucket_rate


def pcy_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pcy(purchase_baskets(spark, data_dir)).candidates


def candidate_support_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pcy(purchase_baskets(spark, data_dir)).candidate_support


def pcy_frequent_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pcy(purchase_baskets(spark, data_dir)).frequent_sets


def frequent_itemsets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir)
    return its.frequent_itemsets(b, its.relative_threshold(b, ITEMSET_FRACTION, "exact"))


def frequent_itemsets_fpgrowth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows as :func:`frequent_itemsets_query`, mined by parallel FP-growth."""
    return its.fpgrowth_itemsets(purchase_baskets(spark, data_dir), ITEMSET_FRACTION)


def itemset_size_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir)
    sets = its.frequent_itemsets(b, its.relative_threshold(b, ITEMSET_FRACTION, "exact"))
    return sets.groupBy(F.size("itemset").alias("size")).agg(
        F.count(F.lit(1)).alias("n_itemsets"), F.max("support").alias("max_support")
    )


def son_local_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir).withColumn("chunk", F.pmod("basket_id", F.lit(SON_CHUNKS)))
    return its.son_local_candidates(b, ITEMSET_FRACTION)


def _frequent_pairs_1pct(b: DataFrame) -> DataFrame:
    return its.frequent_pairs(b, its.relative_threshold(b, PAIR_FRACTION, "ceil"))


def apriori_extend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return its.apriori_extend(_frequent_pairs_1pct(purchase_baskets(spark, data_dir)))


def itemset_support_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir)
    return its.itemset_support(b, its.apriori_extend(_frequent_pairs_1pct(b)))


def frequent_itemsets_by_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir, carry=("store_id",)).where(F.col("store_id").isNotNull())
    thresholds = its.group_thresholds(b, ["store_id"], STORE_FRACTION, rounding="exact")
    return its.frequent_itemsets(b, thresholds, ["store_id"])


def named_frequent_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = _frequent_pairs_1pct(purchase_baskets(spark, data_dir))
    products = table(spark, data_dir, "products").select("item_id", "name")
    na = products.select(F.col("item_id").alias("item_a"), F.col("name").alias("name_a"))
    nb = products.select(F.col("item_id").alias("item_b"), F.col("name").alias("name_b"))
    return pairs.join(na, "item_a", "left").join(nb, "item_b", "left").select(
        "item_a", "item_b", "name_a", "name_b", "support"
    )


def monthly_frequent_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    b = purchase_baskets(spark, data_dir, carry=("bought_at",))
    b = b.withColumn("month", utc_month(F.col("bought_at"), dict(b.dtypes)["bought_at"])).drop("bought_at")
    thresholds = its.group_thresholds(b, ["month"], PAIR_FRACTION, rounding="ceil")
    return its.frequent_pairs(b, thresholds, ["month"]).select("month", "item_a", "item_b", "support")


def heavy_hitter_items_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_items(purchase_baskets(spark, data_dir))


def approx_pair_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_pair_counts(purchase_baskets(spark, data_dir))


def sampled_frequent_itemsets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sampled_frequent_itemsets(
        purchase_baskets(spark, data_dir), ITEMSET_FRACTION, sample_fraction=0.5
    )


# Rules and histories ----------------------------------------------------------------------------


def _buying_rules(baskets: DataFrame) -> DataFrame:
    total = baskets.count()
    sets = cut_lineage(its.son_itemsets(baskets, ITEMSET_FRACTION, total // CHUNK_BASKETS + 1))
    return association_rules(sets, total, RULE_CONFIDENCE)


def association_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product is likely in a basket that holds certain others."""
    return _buying_rules(cut_lineage(purchase_baskets(spark, data_dir)))


def basket_suggestions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the buying rules expect in a basket but that it lacks."""
    baskets = cut_lineage(purchase_baskets(spark, data_dir))
    return suggestions(baskets, cut_lineage(_buying_rules(baskets)))


def customer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer_id, bought_at, basket_id, items`` of all baskets with an item and a known card holder."""
    baskets = purchase_baskets(spark, data_dir, carry=("bought_at",)).where(F.size("items") > 0)
    cards = table(spark, data_dir, "card_scans").where(F.col("customer_id").isNotNull())
    return baskets.join(cards, "basket_id").select("customer_id", "bought_at", "basket_id", "items")


def customer_sequences_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What at least five percent of card customers buy one after the other."""
    return frequent_sequences(cut_lineage(customer_histories(spark, data_dir)), SEQUENCE_FRACTION)


def repurchase_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers buy each product again, and after how many days."""
    return repurchases(customer_histories(spark, data_dir))


# Raw basket lines ---------------------------------------------------------------------------


def parse_basket_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_basket_lines(table(spark, data_dir, "basket_lines"))


def basket_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "basket_quarantine")
    basket_quarantine(table(spark, data_dir, "basket_lines")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def pcy_job(spark: SparkSession, lines: DataFrame, out_dir: str, a: int = HASH_A, b: int = HASH_B,
            n: int = N_BUCKETS, fraction: float = PAIR_FRACTION) -> dict:
    """PCY over raw basket lines, writing ``candidates`` and ``frequentset`` folders.

    Returns the frequent sets DataFrame, the dropped-line count and the
    frequent-bucket rate printed with three decimals.
    """
    baskets = parse_basket_lines(lines)
    s = its.relative_threshold(baskets, fraction, rounding="ceil")
    result = its.pcy(baskets, a, b, n, s)
    write_candidates(result.candidates, f"{out_dir}/candidates")
    write_itemsets(result.frequent_sets, f"{out_dir}/frequentset")
    rate = result.bucket_rate.first()["rate"]
    dropped = basket_quarantine(lines).count()
    sets_path = f"{out_dir}/frequent_sets.parquet"
    result.frequent_sets.write.mode("overwrite").parquet(sets_path)
    print(f"dropped lines: {dropped}")
    print(f"frequent bucket rate: {metric_text(rate, 3)}")
    return {
        "frequent_sets": spark.read.parquet(sets_path),
        "dropped_lines": dropped,
        "bucket_rate": rate,
        "bucket_rate_text": metric_text(rate, 3),
    }


def pcy_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "pcy_job")
    return pcy_job(spark, table(spark, data_dir, "basket_lines"), out)["frequent_sets"]


def pcy_job_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the two files that :func:`pcy_job` writes, in file order: ``file, line_no, line``."""
    out = scratch_path(spark, "pcy_job")
    pcy_job(spark, table(spark, data_dir, "basket_lines"), out)
    read = read_text_lines(spark, {"candidates.txt": f"{out}/candidates", "frequentset.txt": f"{out}/frequentset"})
    return read.select(F.col("input").alias("file"), F.col("read_no").alias("line_no"), "line")


def pcy_positional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = parse_basket_lines(table(spark, data_dir, "basket_lines"), keep_order=True)
    s = its.relative_threshold(baskets, PAIR_FRACTION, rounding="ceil")
    return its.pcy(baskets, HASH_A, HASH_B, N_BUCKETS, s, positional=True).frequent_sets


def son_job(spark: SparkSession, lines: DataFrame, out_dir: str, fraction: float = ITEMSET_FRACTION,
            chunk_rows: int = CHUNK_BASKETS) -> DataFrame:
    """SON over raw basket lines; writes the itemset file and returns ``itemset, support``.

    The chunk count grows with the input so that every chunk holds about
    ``chunk_rows`` baskets.
    """
    baskets = parse_basket_lines(lines)
    total = baskets.count()
    chunks = max(1, -(-total // chunk_rows))
    result = its.son_itemsets(baskets, fraction, chunks)
    path = f"{out_dir}/itemsets.parquet"
    result.write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path)
    write_itemsets(saved, f"{out_dir}/frequentset")
    return saved


def son_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return son_job(spark, table(spark, data_dir, "basket_lines"), scratch_path(spark, "son_job"))


# Reference SQL (DuckDB, tables as views) ------------------------------------------------------
# Each statement states what the query above returns, as an independent test of it.

BASKETS_CTE = """
baskets AS (
  SELECT basket_id, list_sort(list_distinct(list_filter(any_value(items), lambda x: x IS NOT NULL))) AS items
  FROM purchases WHERE items IS NOT NULL GROUP BY basket_id
),
occurrences AS (SELECT basket_id, unnest(items) AS item FROM baskets),
threshold AS (SELECT ceil(0.01 * count(*)) AS s FROM baskets),
item_support AS (SELECT item, count(*) AS support FROM occurrences GROUP BY item),
pair_support AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
  FROM occurrences a JOIN occurrences b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY ALL
),
buckets AS (
  SELECT b.range AS bucket, coalesce(sum(p.support), 0) AS count
  FROM range(0, 100003) b LEFT JOIN pair_support p ON ((31 * p.item_a + 17 * p.item_b) % 100003 + 100003) % 100003 = b.range
  GROUP BY ALL
),
frequent_item AS (SELECT item FROM item_support WHERE support >= (SELECT s FROM threshold)),
candidates AS (
  SELECT a.item AS item_a, b.item AS item_b
  FROM frequent_item a JOIN frequent_item b ON a.item < b.item
  JOIN buckets k ON k.bucket = ((31 * a.item + 17 * b.item) % 100003 + 100003) % 100003
  WHERE k.count >= (SELECT s FROM threshold)
),
frequent_pairs AS (SELECT * FROM pair_support WHERE support >= (SELECT s FROM threshold))
"""

ITEM_COUNTS_SQL = f"WITH {BASKETS_CTE} SELECT item, support FROM item_support"

FREQUENT_ITEMS_SQL = f"""WITH {BASKETS_CTE}
SELECT item, support FROM item_support WHERE support >= (SELECT s FROM threshold)"""

PAIR_COUNTS_SQL = f"WITH {BASKETS_CTE} SELECT item_a, item_b, support FROM pair_support"

BUCKET_COUNTS_SQL = f"WITH {BASKETS_CTE} SELECT bucket, count FROM buckets"

FREQUENT_BUCKET_RATE_SQL = f"""WITH {BASKETS_CTE}
SELECT count(*) FILTER (WHERE count >= (SELECT s FROM threshold)) AS frequent_buckets,
       100003 AS n_buckets,
       count(*) FILTER (WHERE count >= (SELECT s FROM threshold)) / 100003.0 AS rate
FROM buckets"""

PCY_CANDIDATES_SQL = f"WITH {BASKETS_CTE} SELECT item_a, item_b FROM candidates"

CANDIDATE_SUPPORT_SQL = f"""WITH {BASKETS_CTE}
SELECT c.item_a, c.item_b, coalesce(p.support, 0) AS support
FROM candidates c LEFT JOIN pair_support p USING (item_a, item_b)"""

PCY_FREQUENT_PAIRS_SQL = f"""WITH {BASKETS_CTE}
SELECT [item] AS itemset, support FROM item_support WHERE support >= (SELECT s FROM threshold)
UNION ALL
SELECT [item_a, item_b], support FROM frequent_pairs JOIN candidates USING (item_a, item_b)"""

NAMED_FREQUENT_PAIRS_SQL = f"""WITH {BASKETS_CTE}
SELECT f.item_a, f.item_b, pa.name AS name_a, pb.name AS name_b, f.support
FROM frequent_pairs f
LEFT JOIN products pa ON pa.item_id = f.item_a
LEFT JOIN products pb ON pb.item_id = f.item_b"""

APRIORI_EXTEND_SQL = f"""WITH {BASKETS_CTE},
spokes AS (
  SELECT item_a AS pivot, item_b AS other FROM frequent_pairs
  UNION ALL SELECT item_b, item_a FROM frequent_pairs
)
SELECT DISTINCT list_sort([x.pivot, x.other, y.other]) AS itemset
FROM spokes x JOIN spokes y ON x.pivot = y.pivot AND x.other < y.other"""

ITEMSET_SUPPORT_SQL = f"""WITH {BASKETS_CTE},
spokes AS (
  SELECT item_a AS pivot, item_b AS other FROM frequent_pairs
  UNION ALL SELECT item_b, item_a FROM frequent_pairs
),
cands AS (
  SELECT DISTINCT list_sort([x.pivot, x.other, y.other]) AS itemset
  FROM spokes x JOIN spokes y ON x.pivot = y.pivot AND x.other < y.other
)
SELECT c.itemset, count(b.basket_id) AS support
FROM cands c LEFT JOIN baskets b ON list_has_all(b.items, c.itemset)
GROUP BY c.itemset"""

MONTHLY_FREQUENT_PAIRS_SQL = """
WITH baskets AS (
  SELECT basket_id, strftime(any_value(bought_at), '%Y-%m') AS month,
         list_sort(list_distinct(list_filter(any_value(items), lambda x: x IS NOT NULL))) AS items
  FROM purchases WHERE items IS NOT NULL GROUP BY basket_id
),
occ AS (SELECT basket_id, month, unnest(items) AS item FROM baskets),
thresholds AS (SELECT month, ceil(0.01 * count(*)) AS s FROM baskets GROUP BY month),
pairs AS (
  SELECT a.month, a.item AS item_a, b.item AS item_b, count(*) AS support
  FROM occ a JOIN occ b ON a.basket_id = b.basket_id AND a.item < b.item
  GROUP BY ALL
)
SELECT p.month, p.item_a, p.item_b, p.support FROM pairs p JOIN thresholds t USING (month)
WHERE p.support >= t.s"""

BASKET_LINE_TOKENS_CTE = """
tokens AS (
  SELECT line_id, file_name, line, list_transform(string_split(line, ','), lambda t: trim(t, ' ')) AS toks
  FROM basket_lines
),
classified AS (
  SELECT *, CASE
    WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
    WHEN NOT list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL)) THEN 'bad_token'
  END AS reason FROM tokens
)
"""

PARSE_BASKET_LINES_SQL = f"""WITH {BASKET_LINE_TOKENS_CTE}
SELECT line_id AS basket_id, list_sort(list_distinct(list_transform(toks, lambda t: CAST(t AS BIGINT)))) AS items
FROM classified WHERE reason IS NULL"""

BASKET_QUARANTINE_SQL = f"""WITH {BASKET_LINE_TOKENS_CTE}
SELECT line_id, file_name, reason, line FROM classified WHERE reason IS NOT NULL"""

REPURCHASE_INTERVALS_SQL = """
WITH baskets AS (
  SELECT basket_id, any_value(bought_at) AS bought_at, any_value(items) AS items FROM purchases WHERE items IS NOT NULL GROUP BY basket_id
),
times AS (
  SELECT DISTINCT c.customer_id, unnest(list_filter(b.items, lambda x: x IS NOT NULL)) AS item, b.bought_at
  FROM baskets b JOIN card_scans c ON c.basket_id = b.basket_id AND c.customer_id IS NOT NULL
),
steps AS (
  SELECT customer_id, item, epoch_us(bought_at) - lag(epoch_us(bought_at)) OVER (PARTITION BY customer_id, item ORDER BY bought_at) AS us FROM times
)
SELECT item, count(DISTINCT customer_id) AS n_customers, count(DISTINCT customer_id) FILTER (us IS NOT NULL) AS n_repeat,
       count(us) AS n_intervals, median(us / 86400e6) AS median_days
FROM steps GROUP BY item"""

PCY_JOB_FILES_SQL = f"""WITH {BASKET_LINE_TOKENS_CTE},
occurrences AS (
  SELECT line_id AS basket_id, unnest(list_distinct(list_transform(toks, lambda t: CAST(t AS BIGINT)))) AS item FROM classified WHERE reason IS NULL
),
threshold AS (SELECT ceil(0.01 * count(*)) AS s FROM classified WHERE reason IS NULL),
frequent_item AS (SELECT item FROM occurrences GROUP BY item HAVING count(*) >= (SELECT s FROM threshold)),
pair_support AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
  FROM occurrences a JOIN occurrences b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY ALL
),
buckets AS (
  SELECT ((31 * item_a + 17 * item_b) % 100003 + 100003) % 100003 AS bucket FROM pair_support GROUP BY ALL HAVING sum(support) >= (SELECT s FROM threshold)
),
candidates AS (
  SELECT a.item AS i, b.item AS j FROM frequent_item a JOIN frequent_item b ON a.item < b.item
  WHERE ((31 * a.item + 17 * b.item) % 100003 + 100003) % 100003 IN (SELECT bucket FROM buckets)
),
lines AS (
  SELECT 'candidates.txt' AS file, 2 AS size, i, j FROM candidates
  UNION ALL SELECT 'frequentset.txt', 1, item, NULL FROM frequent_item
  UNION ALL SELECT 'frequentset.txt', 2, i, j FROM candidates JOIN pair_support ON item_a = i AND item_b = j WHERE support >= (SELECT s FROM threshold)
)
SELECT file, row_number() OVER (PARTITION BY file ORDER BY size, i, j) AS line_no, CASE size WHEN 1 THEN i::VARCHAR ELSE format('({{}},{{}})', i, j) END AS line
FROM lines"""
