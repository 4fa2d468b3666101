"""Checks of raw line files before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import table
from sparkmine.sources.lines import file_report

#: Which table holds the lines of each kind of file.
LINE_TABLES = {"records": "record_lines", "baskets": "basket_lines", "ratings": "rating_lines", "graph": "adjacency_lines"}


def strict_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tells for every raw file whether a strict load takes it, and where its first malformed line is."""
    reports = [file_report(table(spark, data_dir, name), kind).select(F.lit(kind).alias("kind"), "*") for kind, name in LINE_TABLES.items()]
    return reduce(DataFrame.unionByName, reports)


# Reference SQL (DuckDB, tables as views): what the query above returns.

STRICT_LOAD_SQL = """
WITH judged AS (
  SELECT 'records' AS kind, file_name, line_id, f[4] IS DISTINCT FROM 'event' AND
         (len(f) < 19 OR NOT coalesce(regexp_full_match(f[19], '[+-]?[0-9]+') AND TRY_CAST(f[19] AS BIGINT) IS NOT NULL, false)) AS bad
  FROM (SELECT *, string_split(line, ',') AS f FROM record_lines)
  UNION ALL
  SELECT 'baskets', file_name, line_id,
         NOT list_bool_and(list_transform(string_split(line, ','), lambda t: regexp_full_match(trim(t, ' '), '-?[0-9]+') AND TRY_CAST(trim(t, ' ') AS BIGINT) IS NOT NULL))
  FROM basket_lines
  UNION ALL
  SELECT 'ratings', file_name, line_id, f[1] <> 'userId' AND NOT coalesce(
         regexp_full_match(trim(f[1], ' '), '-?[0-9]+') AND regexp_full_match(trim(f[2], ' '), '-?[0-9]+')
         AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         AND regexp_full_match(trim(f[3], ' '), '[+-]?(([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])'), false)
  FROM (SELECT *, string_split(line, ',') AS f FROM rating_lines)
  UNION ALL
  SELECT 'graph', file_name, line_id, coalesce(list_bool_or(list_transform(
         list_filter(regexp_split_to_array(split_part(line, '#', 1), '[ \\t\\r\\n\\f\\x0B]+'), lambda t: t <> ''),
         lambda t: NOT (regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))), false)
  FROM adjacency_lines
)
SELECT kind, file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad, min(line_id) FILTER (bad) AS first_bad_line_id,
       count(*) FILTER (bad) = 0 AS accepted
FROM judged GROUP BY ALL"""
