"""URL filters: longest matching rule of a block and allow list, as a sorted range join.

A rule names a host and the beginning of a path. Written with the host's labels
reversed, ``com.example /en/``, the pages under a rule lie in one interval of the
sorted keys, and the intervals nest. Pages and rules are sorted together; a
page then needs only the rule that starts last before it and the rules around
that one, which travel with it as a stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.common import lower_ascii, save


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty where it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    part = lambda i: F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _key(host: Column, path: Column) -> Column:
    """Labels from the top domain down, a character that sorts before any other in them, the path."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("\x01"), path)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule its key and the stack of rules of its host that it lies in, itself last.

    Equal rules count once, and then ``block`` wins over ``allow``. A rule with
    a null host or path fits nothing.
    """
    known = (
        rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .where("host IS NOT NULL AND path IS NOT NULL")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    )
    begun = known.select("host", F.col("path").alias("inner"), F.explode(F.expr("transform(sequence(0, length(path)), n -> left(path, n))")).alias("path"))
    entry = F.struct(F.length("path").alias("n"), "path", "verdict")
    return (
        begun.join(known, ["host", "path"])
        .groupBy("host", "inner").agg(F.array_sort(F.collect_list(entry)).alias("stack"))
        .select(_key(F.col("host"), F.col("inner")).alias("key"), "host", "stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Gives every page the verdict of the longest rule that fits its URL.

    ``rules`` has host, path and verdict. A rule fits its host and every
    subdomain if the URL's path starts with the rule's; of two rules of equal
    length, the one with the longer host wins. Returns page_id, host, path, rule
    (host and path joined; null where none fits) and verdict (then ``otherwise``),
    one row per input row, repeated rows and null ids included.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.'))")
    probes = pages.select("host", "path").distinct()
    probes = probes.select("host", "path", F.explode(suffixes).alias("suffix"))
    events = probes.select(_key(F.col("suffix"), F.col("path")).alias("key"), "host", "path", "suffix").unionByName(
        rule_stacks(rules).select("key", F.col("host").alias("suffix"), "stack"), allowMissingColumns=True
    )
    dealt = save(events.repartitionByRange("key", "host").withColumn("part", F.spark_partition_id()), "url-sweep")

    # What is active when a part begins: one row per part.
    start = F.struct("key", "suffix", "stack")
    ends = dealt.groupBy("part").agg(F.max(F.when(F.col("stack").isNotNull(), start)).alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))

    sweep = Window.partitionBy("part").orderBy("key", F.col("stack").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    active = F.last(F.when(F.col("stack").isNotNull(), start), ignorenulls=True).over(sweep)
    swept = dealt.withColumn("active", active).where("stack IS NULL").join(F.broadcast(carried), "part")
    swept = swept.withColumn("active", F.coalesce("active", "carried")).where("active.suffix = suffix")
    fits = swept.withColumn("fit", F.expr("try_element_at(filter(active.stack, r -> startswith(path, r.path)), -1)")).where("fit IS NOT NULL")
    rule = F.concat("suffix", "fit.path")
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("n"), F.length("suffix").alias("m"), rule.alias("rule"), F.col("fit.verdict").alias("verdict"))).alias("best")
    )
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
