"""Text sinks: tab-separated reports and itemset files.

Each writes a folder of ordered part files through Spark; ``single_file=True``
funnels the already-sorted rows through one writer task for small outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.itemsets import format_itemset
from sparkmine.functions.text import format_mean


def report_lines(report: DataFrame, profile: str = "alnum") -> DataFrame:
    """``key<TAB>n<TAB>mean`` lines ordered by key (byte order)."""
    return report.orderBy("key").select(
        F.concat_ws("\t", "key", F.col("n").cast("string"), format_mean(F.col("mean"), profile)).alias("value")
    )


def _write_text(lines: DataFrame, path: str, single_file: bool) -> None:
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("overwrite").text(path)


def write_group_report(report: DataFrame, path: str, profile: str = "alnum", single_file: bool = False) -> None:
    """Writes a key report without a header, in ascending key order."""
    _write_text(report_lines(report, profile), path, single_file)


def candidate_lines(pairs: DataFrame) -> DataFrame:
    """``(i,j)`` per pair, ordered by i then j."""
    return pairs.orderBy("item_a", "item_b").select(
        F.format_string("(%d,%d)", "item_a", "item_b").alias("value")
    )


def write_candidates(pairs: DataFrame, path: str, single_file: bool = False) -> None:
    _write_text(candidate_lines(pairs), path, single_file)


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Itemsets without counts, smaller sets first, then by elements numerically."""
    return itemsets.orderBy(F.size("itemset"), "itemset").select(format_itemset(F.col("itemset")).alias("value"))


def write_itemsets(itemsets: DataFrame, path: str, single_file: bool = False) -> None:
    _write_text(itemset_lines(itemsets), path, single_file)


def write_cluster_rows(clusters: DataFrame, path: str) -> None:
    """Removed clusters as ``cluster<TAB>node_id`` lines, in removal order, ids ascending.

    The row form keeps every line small however large a cluster is.
    """
    removed = clusters.where(~F.col("is_remainder")).orderBy("cluster", "node_id")
    removed.select(F.concat_ws("\t", F.col("cluster").cast("string"), F.col("node_id").cast("string")).alias("value")).write.mode(
        "overwrite").text(path)


def write_adjacency(graph: DataFrame, path: str) -> None:
    """One line per vertex, ``node_id`` and its ``neighbours`` separated by spaces, ids ascending."""
    line = F.array_join(F.concat(F.array("node_id"), F.col("neighbours")), " ")
    graph.orderBy("node_id").select(line.alias("value")).write.mode("overwrite").text(path)


def metric_text(value, digits: int) -> str:
    """A scalar metric printed with a fixed number of decimals, half-even."""
    from decimal import ROUND_HALF_EVEN, Decimal

    q = Decimal(1).scaleb(-digits)
    return str(Decimal(value).quantize(q, rounding=ROUND_HALF_EVEN))


def metric_report(df: DataFrame, col: str, digits: int) -> DataFrame:
    """Adds ``<col>_text``: the metric printed with ``digits`` decimals (bucket rate 3, RMSE 4)."""
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return df.withColumn(f"{col}_text", F.call_function("format_number", F.col(col), F.lit(pattern)))
