"""Raw text files as tables of numbered lines, and checks of whole files.

A line table has ``line_id BIGINT, file_name STRING, line STRING``; what makes a
line malformed depends on the kind of file (``records``, ``baskets``, ``ratings``
or ``graph``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.text import DECIMAL_OR_NAN_PATTERN, MINUS_INTEGER_PATTERN, strict_long
from sparkmine.session import materialize, scratch_path
from sparkmine.sources import ratings, records
from sparkmine.sources.baskets import basket_line_reason


def read_text_lines(spark: SparkSession, inputs: Mapping[str, str]) -> DataFrame:
    """Reads text files into ``input, path, line_no, read_no, line``.

    ``inputs`` names paths of files or folders; the files of one are read in the
    byte order of their paths. ``line_no`` counts from 1 in each file and
    ``read_no`` from 1 in each input, both without gaps. Line feeds, carriage
    returns and the two together end lines, which are otherwise unchanged.

    Files are read in splits, and a split's lines stay in order. So it is enough
    to count the lines of every split and to add up the counts of those before
    it; the lines themselves are neither sorted nor shuffled.
    """
    read = [
        spark.read.option("recursiveFileLookup", True).text(path).select(
            F.lit(name).alias("input"), F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"), F.col("value").alias("line"),
        )
        for name, path in inputs.items()
    ]
    lines = reduce(DataFrame.unionByName, read).withColumn("place", F.monotonically_increasing_id())
    lines, _ = materialize(lines, scratch_path(spark, "lines"))
    splits = lines.groupBy("input", "path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))

    def lines_before(*keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy("path", "split").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(earlier), F.lit(0))

    # One row for each split of the files, which is some hundred megabytes of text.
    begun = splits.select("input", "path", "split", "first", lines_before("input", "path").alias("in_file"), lines_before("input").alias("in_all"))
    within = F.col("place") - F.col("first") + 1
    return lines.join(F.broadcast(begun), ["input", "path", "split"]).select(
        "input", "path", (F.col("in_file") + within).alias("line_no"), (F.col("in_all") + within).alias("read_no"), "line"
    )


def _malformed_record(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    header = F.coalesce(F.get(fields, records.KEY_FIELD) == records.HEADER_TOKEN, F.lit(False))
    return ~header & ((F.size(fields) < records.MIN_FIELDS) | strict_long(F.get(fields, records.VALUE_FIELD)).isNull())


def _malformed_basket(line: Column) -> Column:
    return basket_line_reason(line).isNotNull()


def _malformed_rating(line: Column) -> Column:
    fields = F.split(line, ",", -1)
    user, item, rating = (F.coalesce(F.trim(F.get(fields, i)), F.lit("")) for i in range(3))
    ids = strict_long(user, MINUS_INTEGER_PATTERN).isNotNull() & strict_long(item, MINUS_INTEGER_PATTERN).isNotNull()
    return (F.get(fields, 0) != ratings.HEADER_TOKEN) & ~(ids & rating.rlike(DECIMAL_OR_NAN_PATTERN))


def _malformed_adjacency(line: Column) -> Column:
    tokens = F.split(F.substring_index(line, "#", 1), "[ \\t\\r\\n\\f\\x0B]+", -1)
    return F.exists(tokens, lambda t: (t != "") & strict_long(t, MINUS_INTEGER_PATTERN).isNull())


MALFORMED = {"records": _malformed_record, "baskets": _malformed_basket, "ratings": _malformed_rating, "graph": _malformed_adjacency}


def file_report(lines: DataFrame, kind: str) -> DataFrame:
    """Whether a strict load takes each file: ``file_name, n_lines, n_bad, first_bad_line_id, accepted``.

    ``first_bad_line_id`` is the least one of a malformed line, null if there is none.
    """
    judged = lines.select("file_name", "line_id", MALFORMED[kind](F.col("line")).alias("bad"))
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("bad").alias("n_bad"), F.min(F.when(F.col("bad"), F.col("line_id"))).alias("first_bad_line_id")
    ).withColumn("accepted", F.col("n_bad") == 0)


def strict_lines(lines: DataFrame, kind: str) -> DataFrame:
    """The lines, unless one is malformed: the job that reads them then ends with an error naming its file and line.

    The check runs as the lines pass by, so no line after a malformed one in its
    part of the file gets through, and no second pass is needed.
    """
    where = F.format_string("malformed line %d in %s", "line_id", "file_name")
    checked = F.when(MALFORMED[kind](F.col("line")), F.raise_error(where).cast("string")).otherwise(F.col("line"))
    return lines.withColumn("line", checked)
