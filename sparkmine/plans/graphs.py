"""Graph jobs over the link table and raw adjacency lists.

The link table holds one row per recorded edge (``src``, ``dst``, null
``dst`` allowed); the adjacency lines hold ``node nbr nbr ...`` text.
Clustering parameters: hubs 1 to 8 are the nodes a removal query deletes;
repeated bisection makes 4 cuts on the link graph and 3 on an adjacency file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import graphs as g
from sparkmine.session import cut_lineage, scratch_path, table
from sparkmine.sinks.text import write_adjacency, write_cluster_rows
from sparkmine.sources.graphs import adjacency_tokens, coauthor_graph, parse_adjacency_lines

HUB_IDS = (1, 2, 3, 4, 5, 6, 7, 8)
LINK_CUTS = 4
ADJACENCY_CUTS = 3


def link_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    links = table(spark, data_dir, "links").select("src", "dst")
    return g.vertices_of(links), g.undirected_edges(links)


def undirected_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_graph(spark, data_dir)[1]


def node_degrees_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.node_degrees(*link_graph(spark, data_dir))


def laplacian_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.laplacian(*link_graph(spark, data_dir))


def connected_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.connected_components(*link_graph(spark, data_dir))


def fiedler_vector_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = g.largest_component(*link_graph(spark, data_dir))
    return g.fiedler_vector(v, e).vector


def spectral_bisect_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = g.largest_component(*link_graph(spark, data_dir))
    return g.sign_split(g.fiedler_vector(v, e).vector)


def spectral_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = g.largest_component(*link_graph(spark, data_dir))
    return g.spectral_clusters(v, cut_lineage(e), LINK_CUTS)


def graph_without_nodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    v, e = link_graph(spark, data_dir)
    hubs = spark.createDataFrame([(h,) for h in HUB_IDS], "node_id BIGINT")
    return g.remove_nodes(v, e, hubs)[1]


def parse_adjacency_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency_lines(table(spark, data_dir, "adjacency_lines"))[1]


def adjacency_vertices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of the adjacency lines, and whether one of them lists its neighbours."""
    ids = adjacency_tokens(table(spark, data_dir, "adjacency_lines")).select(F.posexplode("ids").alias("place", "node_id"))
    return ids.groupBy("node_id").agg(F.bool_or(F.col("place") == 0).alias("listed"))


def remaining_vertices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertices that stay when the hubs go, with their degrees before and after."""
    v, e = link_graph(spark, data_dir)
    e = cut_lineage(e)
    left = g.remove_nodes(v, e, spark.createDataFrame([(h,) for h in HUB_IDS], "node_id BIGINT"))
    after = g.node_degrees(*left).withColumnRenamed("degree", "degree_after")
    return after.join(g.node_degrees(v, e), "node_id").select("node_id", F.col("degree").alias("degree_before"), "degree_after")


def spectral_bisect_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bisection of the adjacency graph in numbers: both sides, the edges between them and the vector's sum."""
    v, e = parse_adjacency_lines(table(spark, data_dir, "adjacency_lines"))
    v, e = g.largest_component(cut_lineage(v), cut_lineage(e.where(F.col("src") != F.col("dst"))))
    vector = cut_lineage(g.fiedler_vector(v, e).vector)
    cut = g.edges_by_part(e, vector.select("node_id", (F.col("x") > 0).alias("part"))).where("part != other_part").agg(F.count(F.lit(1)).alias("cut_edges"))
    sides = g.split_summary(vector).select("n_positive", F.col("n_non_positive").alias("n_negative"), F.col("sum_x").alias("x_sum"))
    return sides.join(cut).select("n_positive", "n_negative", "cut_edges", "x_sum")


def spectral_clusters_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of each cluster, the edges inside it and those that its cut removed."""
    v, e = g.largest_component(*link_graph(spark, data_dir))
    e = cut_lineage(e.where(F.col("src") != F.col("dst")))
    return g.cluster_summary(cut_lineage(g.spectral_clusters(v, e, LINK_CUTS)), e)


def coauthor_graph_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who writes papers with whom, also written as adjacency lines that :func:`spectral_job` can read."""
    graph = cut_lineage(coauthor_graph(table(spark, data_dir, "record_lines")))
    write_adjacency(graph, scratch_path(spark, "coauthors"))
    return graph


def spectral_job(spark: SparkSession, lines: DataFrame, k: int = ADJACENCY_CUTS, state_dir: str | None = None,
                 stop_after: int | None = None, report_path: str | None = None) -> DataFrame | None:
    """Repeated bisection of a raw adjacency list; self-loops are ignored.

    Returns ``node_id, cluster, is_remainder`` for every vertex of the file
    and, with ``report_path``, writes the removed clusters in removal order.
    """
    v, e = parse_adjacency_lines(lines)
    e = cut_lineage(e.where(F.col("src") != F.col("dst")))
    clusters = g.spectral_clusters(cut_lineage(v), e, k, state_dir=state_dir, stop_after=stop_after)
    if clusters is not None and report_path is not None:
        write_cluster_rows(clusters, report_path)
    return clusters


def spectral_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = table(spark, data_dir, "adjacency_lines")
    return spectral_job(spark, lines, report_path=scratch_path(spark, "spectral_clusters_report"))


def spectral_job_restart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs one cut, stops, then resumes from the saved state to the end."""
    lines = table(spark, data_dir, "adjacency_lines")
    state = scratch_path(spark, "spectral_job_state")
    spectral_job(spark, lines, state_dir=state, stop_after=1)
    return spectral_job(spark, lines, state_dir=state)


# Reference SQL (DuckDB, tables as views) ------------------------------------------------------
# Each statement states what the query above returns, as an independent test of it.

GRAPH_CTE = """
edges AS (
  SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM links WHERE dst IS NOT NULL
),
vertices AS (SELECT src AS node_id FROM links UNION SELECT dst FROM links WHERE dst IS NOT NULL),
arcs AS (
  SELECT src, dst FROM edges WHERE src <> dst UNION ALL SELECT dst, src FROM edges WHERE src <> dst
)
"""

UNDIRECTED_EDGES_SQL = f"WITH {GRAPH_CTE} SELECT src, dst FROM edges"

NODE_DEGREES_SQL = f"""WITH {GRAPH_CTE}
SELECT v.node_id, count(a.dst) AS degree FROM vertices v LEFT JOIN arcs a ON a.src = v.node_id GROUP BY v.node_id"""

LAPLACIAN_SQL = f"""WITH {GRAPH_CTE}
SELECT src AS i, src AS j, count(*)::DOUBLE AS value FROM arcs GROUP BY src
UNION ALL
SELECT src, dst, -1.0 FROM arcs"""

GRAPH_WITHOUT_NODES_SQL = f"""WITH {GRAPH_CTE}
SELECT src, dst FROM edges WHERE src NOT BETWEEN 1 AND 8 AND dst NOT BETWEEN 1 AND 8"""

CONNECTED_COMPONENTS_SQL = f"""WITH RECURSIVE {GRAPH_CTE},
reach(node_id, other) AS (
  SELECT node_id, node_id FROM vertices
  UNION
  SELECT r.node_id, a.dst FROM reach r JOIN arcs a ON a.src = r.other
)
SELECT node_id, min(other) AS component FROM reach GROUP BY node_id"""

PARSE_ADJACENCY_LINES_SQL = """
WITH body AS (
  SELECT line_id, list_filter(regexp_split_to_array(split_part(line, '#', 1), '[ \\t\\r\\n\\f\\x0B]+'), lambda t: t <> '') AS toks
  FROM adjacency_lines
),
kept AS (
  SELECT line_id, list_transform(toks, lambda t: CAST(t AS BIGINT)) AS ids FROM body
  WHERE len(toks) > 0 AND list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))
),
nbrs AS (SELECT ids[1] AS a, unnest(ids[2:]) AS b FROM kept)
SELECT DISTINCT least(a, b) AS src, greatest(a, b) AS dst FROM nbrs"""


ADJACENCY_VERTICES_SQL = """
WITH body AS (
  SELECT list_filter(regexp_split_to_array(split_part(line, '#', 1), '[ \\t\\r\\n\\f\\x0B]+'), lambda t: t <> '') AS toks FROM adjacency_lines
),
kept AS (
  SELECT list_transform(toks, lambda t: CAST(t AS BIGINT)) AS ids FROM body
  WHERE len(toks) > 0 AND list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))
)
SELECT node_id, bool_or(node_id = head) AS listed FROM (SELECT unnest(ids) AS node_id, ids[1] AS head FROM kept) GROUP BY node_id"""

REMAINING_VERTICES_SQL = f"""WITH {GRAPH_CTE}
SELECT v.node_id, count(a.dst) AS degree_before, count(a.dst) FILTER (a.dst NOT BETWEEN 1 AND 8) AS degree_after
FROM vertices v LEFT JOIN arcs a ON a.src = v.node_id WHERE v.node_id NOT BETWEEN 1 AND 8 GROUP BY v.node_id"""

COAUTHOR_GRAPH_SQL = """
WITH written AS (
  SELECT DISTINCT f[1] AS paper, trim(unnest(string_split(f[10], ';')), ' ') AS author
  FROM (SELECT string_split(line, ',') AS f FROM record_lines) WHERE len(f) >= 10 AND f[4] <> 'event'
),
papers AS (SELECT * FROM written WHERE author <> ''),
authors AS (SELECT author, count(*) AS n_papers, row_number() OVER (ORDER BY author) AS node_id FROM papers GROUP BY author),
numbered AS (SELECT paper, node_id FROM papers JOIN authors USING (author)),
pairs AS (SELECT DISTINCT a.node_id, b.node_id AS other FROM numbered a JOIN numbered b ON a.paper = b.paper AND a.node_id <> b.node_id)
SELECT a.node_id, a.author, a.n_papers, coalesce(list_sort(list(p.other) FILTER (p.other IS NOT NULL)), []) AS neighbours
FROM authors a LEFT JOIN pairs p USING (node_id) GROUP BY ALL"""
