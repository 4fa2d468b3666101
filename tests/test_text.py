"""Key cleaning, record parsing and number formatting on made-up odd rows."""

from pyspark.sql import functions as F

from sparkmine.functions.text import INTEGER_PATTERN, clean_key_alnum, clean_key_ascii, format_mean


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s STRING").select(expr(F.col("s")).alias("x")).first()["x"]


def test_key_profiles(spark):
    assert _one(spark, "Crème  Data-Days", clean_key_alnum) == "cr me datadays"
    assert _one(spark, "Crème  Data-Days", clean_key_ascii) == "crme datadays"
    assert _one(spark, "\t[Open]\tSystems?!", clean_key_alnum) == "open systems"
    assert _one(spark, "\t[Open]\tSystems?!", clean_key_ascii) == "open \tsystems"
    assert _one(spark, "O'Neil/ML_Conf", clean_key_alnum) == "oneil ml conf"
    assert _one(spark, "?!", clean_key_alnum) == ""


def test_mean_formats(spark):
    df = spark.createDataFrame([(0.5,), (1.0625,), (2.0,), (1.0005,)], "x DOUBLE")
    a = [r[0] for r in df.select(format_mean(F.col("x"), "alnum")).collect()]
    b = [r[0] for r in df.select(format_mean(F.col("x"), "ascii")).collect()]
    assert a == [".5", "1.062", "2.0", "1.0"]
    assert b == ["0.5", "1.063", "2.0", "1.0"]


def _record(event, pages, extra=""):
    fields = ["id", "title", "2020", event, "conf"] + ["x"] * 13 + [pages, "abstract"]
    return ",".join(fields) + extra


def test_metric_report(spark):
    from sparkmine.sinks.text import metric_report

    df = spark.createDataFrame([(1, 2.27767121), (2, 0.5)], "iteration INT, rmse DOUBLE")
    got = [r["rmse_text"] for r in metric_report(df, "rmse", 4).orderBy("iteration").collect()]
    assert got == ["2.2777", "0.5000"]


def test_number_before_a_line_end_is_no_number(spark):
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",)], "v string")
    assert [r.ok for r in rows.select(F.col("v").rlike(INTEGER_PATTERN).alias("ok")).collect()] == [True, False, False]
