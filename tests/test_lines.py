"""Line numbers over many files and splits, and the strict load."""

import pytest
from pyspark.errors import PySparkException

from sparkmine.sources.lines import file_report, read_text_lines, strict_lines


def test_numbers_follow_paths_and_splits(spark, tmp_path):
    files = {
        "b/one.txt": "first\r\n second \r\rlast without an end",
        "a/two.txt": "\n".join(f"é{i}\t" for i in range(4000)) + "\n",
        "a/none.txt": "",
        "c.txt": "same\nsame\n\n#\n",
    }
    for name, text in files.items():
        (tmp_path / "all" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "all" / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = read_text_lines(spark, {"x": str(tmp_path / "all"), "y": str(tmp_path / "all" / "c.txt")}).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = [("a/two.txt", i + 1, f"é{i}\t") for i in range(4000)]
    want += [("b/one.txt", i + 1, line) for i, line in enumerate(["first", " second ", "", "last without an end"])]
    want += [("c.txt", i + 1, line) for i, line in enumerate(["same", "same", "", "#"])]
    got = sorted((r["input"], r["read_no"], r["path"].split("/all/")[1], r["line_no"], r["line"]) for r in rows)
    assert got == [("x", i, *row) for i, row in enumerate(want, 1)] + [("y", i, *row) for i, row in enumerate(want[-4:], 1)]


@pytest.mark.parametrize("kind,good,bad", [
    ("baskets", ["1,2", " 3 , -4"], ["", "1,x", "1,", "99999999999999999999"]),
    ("ratings", ["userId,movieId", "1, 2 ,3.5,9", "1,2,nan"], ["", "1,2", "a,2,3", "1,2,x"]),
    ("graph", ["", "# only words", "1 2\t3 # x", "5"], ["1 n/a", "1.5"]),
    ("records", ["a,b,c,event", ",".join("abcd" + "e" * 14) + ",7"], ["", "a,b", ",".join("abcd" + "e" * 14) + ", 7"]),
])
def test_strict_load(spark, kind, good, bad):
    lines = lambda texts, name: spark.createDataFrame([(i, name, t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")
    fine, mixed = lines(good, "fine"), lines(good + bad, "mixed")
    report = {r["file_name"]: r for r in file_report(fine.union(mixed), kind).collect()}
    assert report["fine"]["accepted"] and report["fine"]["first_bad_line_id"] is None
    assert (report["mixed"]["n_lines"], report["mixed"]["n_bad"], report["mixed"]["first_bad_line_id"], report["mixed"]["accepted"]) == (len(good + bad), len(bad), len(good), False)
    assert [r["line"] for r in strict_lines(fine, kind).orderBy("line_id").collect()] == good
    with pytest.raises(PySparkException, match="malformed line \\d+ in mixed"):
        strict_lines(mixed, kind).collect()
