"""Structured Streaming jobs over purchases, ratings, links and record lines.

Every job reads a streaming DataFrame, keeps its running state in Spark's
state store under a checkpoint location (so a stopped job resumes without
counting any row twice), and publishes its result through ``foreachBatch``:
aggregates are rewritten as a whole after each batch, keyed tables are
upserted into versioned Parquet folders. ``run_available`` processes
everything available and stops, which is how a scheduled job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.itemsets import array_pairs, pair_bucket, to_itemset
from sparkmine.functions.text import instant_to_ntz, ntz_to_instant
from sparkmine.sources import records as rec

# Publishing ------------------------------------------------------------------------------


def run_available(stream_writer, checkpoint: str) -> None:
    """Starts the writer on all available input and waits until it is processed."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def publish_complete(agg: DataFrame, out_path: str, checkpoint: str) -> None:
    """Runs a streaming aggregate in complete mode, rewriting ``out_path`` after each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_available(agg.writeStream.outputMode("complete").foreachBatch(write), checkpoint)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Path of the newest ``v=<n>`` folder under ``root`` with a completed write (``n < below``)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    best = None
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if below is not None and v >= below:
                continue
            best = v if best is None or v > best else best
    return None if best is None else os.path.join(root, f"v={best:012d}")


def upsert_versioned(batch: DataFrame, batch_id: int, root: str, keys: list[str]) -> None:
    """Writes ``previous version minus updated keys, plus the batch`` as version ``batch_id``.

    Replaying a batch id rebuilds the same version from the one before it, so
    the table is exactly-once under restarts.
    """
    spark = batch.sparkSession
    prev = latest_version(spark, root, below=batch_id)
    target = os.path.join(root, f"v={batch_id:012d}")
    if prev is not None:
        old = spark.read.parquet(prev)
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    else:
        merged = batch
    merged.write.mode("overwrite").parquet(target)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)


# Baskets ----------------------------------------------------------------------------------


def distinct_baskets(purchases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Streaming baskets: the first copy of each ``basket_id``, items distinct and sorted.

    Re-sent copies may arrive batches apart, so the seen ids stay in the
    state store (spread over the shuffle partitions by id).
    """
    kept = purchases.where(F.col("items").isNotNull()).dropDuplicates(["basket_id"])
    return kept.select("basket_id", to_itemset("items").alias("items"), *carry)


def item_counts(purchases: DataFrame) -> DataFrame:
    """Running ``item, support``."""
    b = distinct_baskets(purchases)
    return b.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("support"))


def bucket_counts(purchases: DataFrame, a: int, b: int, n: int) -> DataFrame:
    """Running pair occurrences per hash bucket: ``bucket, count``."""
    baskets = distinct_baskets(purchases)
    pairs = baskets.select(F.inline(array_pairs(F.col("items"))))
    return pairs.select(pair_bucket("item_a", "item_b", a, b, n).alias("bucket")).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("count")
    )


def hourly_item_counts(purchases: DataFrame) -> DataFrame:
    """Running ``window_start, item, support`` per purchase hour; late rows update their hour."""
    b = distinct_baskets(purchases, carry=("bought_at",))
    return b.select(F.window("bought_at", "1 hour").start.alias("window_start"), F.explode("items").alias("item")).groupBy(
        "window_start", "item"
    ).agg(F.count(F.lit(1)).alias("support"))


def hourly_item_counts_watermarked(purchases: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Per purchase hour and item, emitted once the hour closes.

    The watermark trails the latest ``bought_at`` seen by ``lateness``; an
    hour is final once the watermark passes its end, and rows arriving for a
    closed hour are dropped. Copy removal also forgets ids older than the
    watermark, so all state stays bounded.
    """
    rows = purchases.where(F.col("items").isNotNull())
    if dict(rows.dtypes)["bought_at"] == "timestamp_ntz":
        # Watermarks need zoned timestamps; the wall clock is UTC.
        rows = rows.withColumn("bought_at", ntz_to_instant(F.col("bought_at")))
    w = rows.withWatermark("bought_at", lateness)
    b = w.dropDuplicatesWithinWatermark(["basket_id"]).select(
        "bought_at", to_itemset("items").alias("items")
    )
    return b.select(F.window("bought_at", "1 hour").alias("w"), F.explode("items").alias("item")).groupBy(
        "w", "item"
    ).agg(F.count(F.lit(1)).alias("support")).select(
        instant_to_ntz(F.col("w.start")).alias("window_start"), "item", "support"
    )


def publish_append(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Appends finalized rows of an append-mode stream to Parquet."""
    run_available(stream.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)


# Ratings ---------------------------------------------------------------------------------


def latest_rating_updates(events: DataFrame) -> DataFrame:
    """Running winner per cell in update mode: ``user_id, item_id, rating, rated_at``.

    The state keeps, per cell, the event with the greatest ``rated_at`` (tie:
    greatest ``rating_id``), so an older event arriving late never wins.
    """
    return events.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "rating_id")).alias("w")
    ).select("user_id", "item_id", F.col("w.rating").alias("rating"), F.col("w.rated_at").alias("rated_at"))


def upsert_latest_ratings(events: DataFrame, table_root: str, checkpoint: str) -> None:
    """Upserts changed cells into the versioned cell table after each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_versioned(batch, batch_id, table_root, ["user_id", "item_id"])

    run_available(latest_rating_updates(events).writeStream.outputMode("update").foreachBatch(write), checkpoint)


def observed_cells(cells: DataFrame) -> DataFrame:
    """Drops cells whose deciding rating is null or NaN."""
    return cells.where(F.col("rating").isNotNull() & ~F.isnan("rating"))


# Links ----------------------------------------------------------------------------------


def node_degrees(links: DataFrame) -> DataFrame:
    """Running ``node_id, degree`` from a link stream.

    Each distinct non-loop edge is kept once in the state store (ids in both
    orders), so a repeated or reversed edge changes nothing. Vertices seen
    only with a null ``dst`` or on a self-loop get degree 0.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("node_id"), "src", "dst")
    touched = ends.where(F.col("node_id").isNotNull()).select(
        "node_id",
        F.when(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")),
               F.when(F.col("node_id") == F.col("src"), F.col("dst")).otherwise(F.col("src"))).alias("nbr"),
    )
    distinct_pairs = touched.dropDuplicates(["node_id", "nbr"])
    return distinct_pairs.groupBy("node_id").agg(F.count("nbr").alias("degree"))


# Record lines ----------------------------------------------------------------------------


def venue_pages(lines: DataFrame, quarantine_path: str, report_path: str, checkpoint: str) -> None:
    """Running ``key, n, mean`` of the letters-and-digits report; rejected lines go to quarantine.

    Each batch appends its rejected lines (with the first failing reason) to
    the quarantine folder under its batch id and rewrites the report from the
    running ``key, n, total`` state.
    """
    classified = rec.classify_record_lines(lines)

    def write_quarantine(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch={batch_id}"))

    rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "reason", "line")
    run_available(rejected.writeStream.foreachBatch(write_quarantine), checkpoint + "/quarantine")
    kept = classified.where(F.col("reason").isNull())
    agg = kept.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("page_count").alias("total"))
    publish_complete(agg, report_path, checkpoint + "/report")


def report_from_totals(totals: DataFrame) -> DataFrame:
    """``key, n, mean`` from ``key, n, total``."""
    return totals.select("key", "n", (F.col("total").cast("double") / F.col("n")).alias("mean"))
