"""Text files that the sinks write, read back line by line."""

from sparkmine.sinks.text import write_adjacency, write_candidates, write_cluster_rows, write_group_report, write_itemsets
from sparkmine.sources.lines import read_text_lines


def lines_of(spark, path):
    rows = read_text_lines(spark, {"": str(path)}).orderBy("read_no").collect()
    assert [r["read_no"] for r in rows] == list(range(1, len(rows) + 1))
    return [r["line"] for r in rows]


def test_files_are_in_order(spark, tmp_path):
    report = spark.createDataFrame([("b", 2, 1.5), ("a b", 1, 0.25), ("a", 3, 2.0)], "key string, n long, mean double").repartition(3)
    write_group_report(report, str(tmp_path / "report"))
    assert lines_of(spark, tmp_path / "report") == ["a\t3\t2.0", "a b\t1\t.25", "b\t2\t1.5"]

    pairs = spark.createDataFrame([(10, 11), (2, 30), (2, 4)], "item_a long, item_b long").repartition(3)
    write_candidates(pairs, str(tmp_path / "pairs"))
    assert lines_of(spark, tmp_path / "pairs") == ["(2,4)", "(2,30)", "(10,11)"]

    sets = spark.createDataFrame([([1, 2, 3],), ([10],), ([9],), ([2, 10],), ([2, 9],)], "itemset array<long>").repartition(3)
    write_itemsets(sets, str(tmp_path / "sets"))
    assert lines_of(spark, tmp_path / "sets") == ["9", "10", "(2,9)", "(2,10)", "(1,2,3)"]

    clusters = spark.createDataFrame([(10, 1, False), (9, 1, False), (5, 0, False), (1, 2, True)], "node_id long, cluster int, is_remainder boolean").repartition(3)
    write_cluster_rows(clusters, str(tmp_path / "clusters"))
    assert lines_of(spark, tmp_path / "clusters") == ["0\t5", "1\t9", "1\t10"]

    graph = spark.createDataFrame([(2, [1, 10]), (10, [2]), (1, [2]), (11, [])], "node_id long, neighbours array<long>").repartition(3)
    write_adjacency(graph, str(tmp_path / "graph"))
    assert lines_of(spark, tmp_path / "graph") == ["1 2", "2 1 10", "10 2", "11"]
