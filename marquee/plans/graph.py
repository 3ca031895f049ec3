"""Graph jobs over the film-actor graph built from the raw movie rows.

Every job first writes the graph's vertices and edges to its run folder and
reads them back, so the searches that follow join against stored tables
rather than re-deriving the graph from the CSV rows at each level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import graph as gr
from marquee.operators.core import core_numbers
from marquee.operators.influence import influence
from marquee.session import new_run_dir, run_together
from marquee.sources.tables import read_table

FOCUS = "actor:Hamqua Lumdanul"
OTHER = "actor:Peesk Mifatri"
EGO_DEPTH = 2
EXACT_DEPTH = 2
ROUNDS = 2


def _graph(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    vertices, edges = gr.build_graph(read_table(spark, tables_dir, "movie_rows"))
    run_together(lambda: vertices.write.mode("errorifexists").parquet(f"{out_dir}/vertices"),
                 lambda: edges.write.mode("errorifexists").parquet(f"{out_dir}/edges"))
    return spark.read.parquet(f"{out_dir}/vertices"), spark.read.parquet(f"{out_dir}/edges")


def _searchable(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """(vertices, adjacency): both directions of every edge stored once for the search.

    The two are written by concurrent jobs straight from the movie rows; the
    undirected edge table itself is not needed by a search.
    """
    vertices, edges = gr.build_graph(read_table(spark, tables_dir, "movie_rows"))
    run_together(lambda: vertices.write.mode("errorifexists").parquet(f"{out_dir}/vertices"),
                 lambda: gr.adjacency(edges).write.mode("errorifexists").parquet(f"{out_dir}/adjacency"))
    return spark.read.parquet(f"{out_dir}/vertices"), spark.read.parquet(f"{out_dir}/adjacency")


def actor_graph_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vertex and edge tables; return vertices with sorted neighbour ids."""
    out_dir = out_dir or new_run_dir(spark, "actor_graph_build")
    vertices, edges = _graph(spark, tables_dir, out_dir)
    return gr.with_neighbours(vertices, gr.adjacency(edges))


def actor_distances(spark: SparkSession, tables_dir: str, focus: str = FOCUS) -> DataFrame:
    """The whole breadth-first search from ``focus``: every reachable vertex's distance."""
    out_dir = new_run_dir(spark, "actor_distances")
    vertices, adj = _searchable(spark, tables_dir, out_dir)
    return gr.distances(spark, vertices, adj, focus, f"{out_dir}/search")


def actor_influence(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well every actor is linked, through many films, to other well-linked actors.

    Writes the graph and each round of the search below ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "actor_influence")
    vertices, edges = _graph(spark, tables_dir, out_dir)
    scores = influence(vertices, edges, f"{out_dir}/search")
    return (scores.where(gr.vertex_kind(F.col("id")) == gr.ACTOR)
            .select(gr.vertex_name(F.col("id")).alias("actor"), "score"))


def actor_core(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How deep every actor sits among actors who are all linked to each other by common films.

    Two actors are linked if some line of the movie rows names both.
    """
    out_dir = out_dir or new_run_dir(spark, "actor_core")
    casts = read_table(spark, tables_dir, "movie_rows").select(F.array_compact(F.array_distinct(F.array(*gr.ACTOR_COLUMNS))).alias("cast"))
    credits = casts.select(F.explode("cast").alias("id"), "cast")
    links = credits.select("id", F.explode("cast").alias("other")).where("id != other").distinct()
    return core_numbers(credits.select("id").distinct(), links, f"{out_dir}/search").withColumnRenamed("id", "actor")


def ego_graph(spark: SparkSession, tables_dir: str, focus: str = FOCUS, depth: int = EGO_DEPTH) -> DataFrame:
    """Vertices within ``depth`` of ``focus`` with their neighbours inside that set."""
    out_dir = new_run_dir(spark, "ego_graph")
    vertices, adj = _searchable(spark, tables_dir, out_dir)
    reached = gr.distances(spark, vertices, adj, focus, f"{out_dir}/search", depth)
    return gr.ego_graph(reached, adj)


def nodes_at_depth(spark: SparkSession, tables_dir: str, focus: str = FOCUS, depth: int = EXACT_DEPTH) -> DataFrame:
    """Vertices at exactly ``depth`` from ``focus``."""
    out_dir = new_run_dir(spark, "nodes_at_depth")
    vertices, adj = _searchable(spark, tables_dir, out_dir)
    reached = gr.distances(spark, vertices, adj, focus, f"{out_dir}/search", depth)
    return reached.filter(F.col("distance") == depth).select("id", "kind")


def _walks(spark: SparkSession, tables_dir: str, focus: str, rounds: int, job: str) -> DataFrame:
    out_dir = new_run_dir(spark, job)
    _, edges = _graph(spark, tables_dir, out_dir)
    start = spark.createDataFrame([([focus],)], "path array<string>")
    return gr.expand_paths(start, gr.adjacency(edges), rounds)


def expand_paths(spark: SparkSession, tables_dir: str, focus: str = FOCUS, rounds: int = ROUNDS) -> DataFrame:
    """Every walk of ``rounds`` steps from ``focus``, revisits allowed."""
    return _walks(spark, tables_dir, focus, rounds, "expand_paths")


def describe_paths(spark: SparkSession, tables_dir: str, focus: str = FOCUS, rounds: int = ROUNDS) -> DataFrame:
    """The walks of ``expand_paths`` told as sentences."""
    return gr.describe_paths(_walks(spark, tables_dir, focus, rounds, "describe_paths"))


def shortest_path(spark: SparkSession, tables_dir: str, a: str = FOCUS, b: str = OTHER) -> DataFrame:
    """The lexicographically smallest among the shortest paths from ``a`` to ``b``."""
    out_dir = new_run_dir(spark, "shortest_path")
    vertices, adj = _searchable(spark, tables_dir, out_dir)
    return gr.shortest_path(spark, vertices, adj, a, b, f"{out_dir}/search")


def induced_subgraph(spark: SparkSession, tables_dir: str, focus: str = FOCUS, other: str = OTHER) -> DataFrame:
    """Edges among ``focus``, the films adjacent to it, and ``other``."""
    out_dir = new_run_dir(spark, "induced_subgraph")
    vertices, edges = _graph(spark, tables_dir, out_dir)
    films = edges.filter(F.col("dst") == F.lit(focus)).select(F.col("src").alias("id"))
    ends = vertices.filter(F.col("id").isin(focus, other)).select("id")
    return gr.induced_subgraph(edges, films.unionByName(ends))


def actor_collaborators(spark: SparkSession, tables_dir: str, focus: str = FOCUS) -> DataFrame:
    """Actors who share a film with ``focus``, with the number of shared films."""
    out_dir = new_run_dir(spark, "actor_collaborators")
    _, edges = _graph(spark, tables_dir, out_dir)
    return gr.collaborators(edges, focus)


# The graph in SQL: film and actor vertices and the distinct film-actor edges.
GRAPH_CTE = """
WITH lines AS (
  SELECT line_no, split_part(movie_title, chr(160), 1) AS film, imdb_score, actor_1_name, actor_2_name, actor_3_name
  FROM movie_rows),
edges AS (
  SELECT DISTINCT 'movie:' || film AS src, 'actor:' || actor AS dst FROM (
    SELECT film, actor_1_name AS actor FROM lines UNION ALL SELECT film, actor_2_name FROM lines
    UNION ALL SELECT film, actor_3_name FROM lines) WHERE actor IS NOT NULL),
adj AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges)
"""

ACTOR_GRAPH_BUILD_SQL = GRAPH_CTE + r"""
, last AS (
  SELECT film, imdb_score FROM lines QUALIFY row_number() OVER (PARTITION BY film ORDER BY line_no DESC) = 1),
films AS (
  SELECT 'movie:' || film AS id, 'movie' AS kind, film AS name,
    CASE WHEN regexp_full_match(imdb_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(imdb_score AS DOUBLE) END AS imdb_score
  FROM last),
actors AS (SELECT DISTINCT dst AS id, 'actor' AS kind, substr(dst, 7) AS name, CAST(NULL AS DOUBLE) AS imdb_score
           FROM edges),
v AS (SELECT * FROM films UNION ALL SELECT * FROM actors)
SELECT v.*, coalesce((SELECT list_sort(list(DISTINCT a.dst)) FROM adj a WHERE a.src = v.id), []) AS neighbours
FROM v
"""

INDUCED_SUBGRAPH_SQL = GRAPH_CTE + """
, nodes AS (
  SELECT src AS id FROM edges WHERE dst = 'actor:Hamqua Lumdanul'
  UNION SELECT dst FROM edges WHERE dst IN ('actor:Hamqua Lumdanul', 'actor:Peesk Mifatri'))
SELECT src, dst FROM edges WHERE src IN (SELECT id FROM nodes) AND dst IN (SELECT id FROM nodes)
"""

EXPAND_PATHS_SQL = GRAPH_CTE + """
SELECT DISTINCT ['actor:Hamqua Lumdanul', a1.dst, a2.dst] AS path
FROM adj a1 JOIN adj a2 ON a2.src = a1.dst WHERE a1.src = 'actor:Hamqua Lumdanul'
"""

ACTOR_COLLABORATORS_SQL = GRAPH_CTE + """
SELECT e.dst AS actor, count(*) AS films FROM edges e
WHERE e.src IN (SELECT src FROM edges WHERE dst = 'actor:Hamqua Lumdanul') AND e.dst <> 'actor:Hamqua Lumdanul'
GROUP BY e.dst
"""

# Breadth-first search in SQL: a recursive query keyed by vertex id, where
# each round adds the unseen neighbours of the last round's vertices.
_BFS_CTE = GRAPH_CTE + """
, bfs AS (
  SELECT * FROM (
    WITH RECURSIVE walk(id, distance) USING KEY (id) AS (
      SELECT DISTINCT src AS id, 0 AS distance FROM adj WHERE src = 'actor:Hamqua Lumdanul'
      UNION
      SELECT DISTINCT a.dst, w.distance + 1 FROM walk w JOIN adj a ON a.src = w.id
      WHERE a.dst NOT IN (SELECT id FROM recurring.walk) AND w.distance < {limit})
    SELECT * FROM walk))
"""

ACTOR_DISTANCES_SQL = _BFS_CTE.replace("{limit}", "1000000") + """
SELECT id, split_part(id, ':', 1) AS kind, CAST(distance AS INTEGER) AS distance FROM bfs
"""

NODES_AT_DEPTH_SQL = _BFS_CTE.replace("{limit}", "2") + """
SELECT id, split_part(id, ':', 1) AS kind FROM bfs WHERE distance = 2
"""

EGO_GRAPH_SQL = _BFS_CTE.replace("{limit}", "2") + """
SELECT b.id, split_part(b.id, ':', 1) AS kind, CAST(b.distance AS INTEGER) AS distance,
  coalesce((SELECT list_sort(list(DISTINCT a.dst)) FROM adj a
            WHERE a.src = b.id AND a.dst IN (SELECT id FROM bfs)), []) AS neighbours
FROM bfs b
"""

SHORTEST_PATH_SQL = GRAPH_CTE + """
, paths AS (
  SELECT * FROM (
    WITH RECURSIVE walk(id, path, hops) USING KEY (id) AS (
      SELECT DISTINCT src AS id, [src] AS path, 0 AS hops FROM adj WHERE src = 'actor:Hamqua Lumdanul'
      UNION
      SELECT a.dst, min(list_append(w.path, a.dst)), min(w.hops) + 1 FROM walk w JOIN adj a ON a.src = w.id
      WHERE a.dst NOT IN (SELECT id FROM recurring.walk) GROUP BY a.dst)
    SELECT * FROM walk)),
hit AS (SELECT path, CAST(hops AS INTEGER) AS length FROM paths WHERE id = 'actor:Peesk Mifatri'
        AND 'actor:Peesk Mifatri' IN (SELECT src FROM adj))
SELECT * FROM hit
UNION ALL SELECT CAST([] AS VARCHAR[]), CAST(NULL AS INTEGER) WHERE NOT EXISTS (SELECT 1 FROM hit)
"""

DESCRIBE_PATHS_SQL = EXPAND_PATHS_SQL.replace(
    "SELECT DISTINCT ['actor:Hamqua Lumdanul', a1.dst, a2.dst] AS path",
    "SELECT DISTINCT ['actor:Hamqua Lumdanul', a1.dst, a2.dst] AS path, "
    "'Hamqua Lumdanul actuó en \"' || substr(a1.dst, 7) || '\" con ' || substr(a2.dst, 7) AS text")
