"""The film-actor graph and its searches, as iterated joins.

Vertices are ``movie:<title>`` and ``actor:<name>``; an undirected edge joins
a film and each actor credited on one of its lines.  Searches run
breadth-first, one join per level: the frontier is joined to the adjacency,
reduced to one row per vertex, and vertices already seen are removed.  In an
undirected graph the neighbours of level d lie in levels d-1, d and d+1, so
only the last two levels are anti-joined, never the whole visited set.  Each
level is written to the run folder before the next one starts, which cuts the
lineage (a lost executor recomputes one level, not the whole search); only
the empty-frontier test reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import NO_BREAK_SPACE, cut_at, parse_decimal

MOVIE = "movie"
ACTOR = "actor"
ACTOR_COLUMNS = ["actor_1_name", "actor_2_name", "actor_3_name"]


def vertex_id(kind: str, name: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), name)


def vertex_name(vid: Column) -> Column:
    """The name inside an id: the text after its kind prefix."""
    return F.regexp_replace(vid, r"^(movie|actor):", "")


def vertex_kind(vid: Column) -> Column:
    return F.substring_index(vid, ":", 1)


def build_graph(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vertices, edges) from raw movie rows.

    vertices: (id, kind, name, imdb_score); a film's score is taken from its
    last line (largest line_no).  edges: distinct (src film id, dst actor id).
    Missing actors make no vertex and no edge.
    """
    films = raw.select("line_no", cut_at(F.col("movie_title"), NO_BREAK_SPACE).alias("name"),
                       parse_decimal(F.col("imdb_score")).alias("score"), *ACTOR_COLUMNS)
    film_vertices = (films.groupBy("name").agg(F.max(F.struct("line_no", "score")).alias("_last"))
                     .select(vertex_id(MOVIE, F.col("name")).alias("id"), F.lit(MOVIE).alias("kind"), "name",
                             F.col("_last.score").alias("imdb_score")))
    credits = (films.select("name", F.explode(F.array(*[F.col(c) for c in ACTOR_COLUMNS])).alias("actor"))
               .filter(F.col("actor").isNotNull()))
    edges = credits.select(vertex_id(MOVIE, F.col("name")).alias("src"),
                           vertex_id(ACTOR, F.col("actor")).alias("dst")).distinct()
    actor_vertices = credits.select(F.col("actor").alias("name")).distinct().select(
        vertex_id(ACTOR, F.col("name")).alias("id"), F.lit(ACTOR).alias("kind"), "name",
        F.lit(None).cast("double").alias("imdb_score"))
    return film_vertices.unionByName(actor_vertices), edges


def adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge, as (src, dst)."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def with_neighbours(vertices: DataFrame, adj: DataFrame) -> DataFrame:
    """Vertices with the sorted array of their distinct neighbour ids (empty if none)."""
    lists = adj.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("neighbours"))
    return (vertices.join(lists, vertices.id == lists.src, "left")
            .select("id", "kind", "name", "imdb_score",
                    F.coalesce("neighbours", F.array().cast(T.ArrayType(T.StringType()))).alias("neighbours")))


def _start(spark: SparkSession, vertices: DataFrame, focus: str) -> DataFrame:
    return vertices.filter(F.col("id") == F.lit(focus)).select("id", F.lit(0).alias("distance"))


def bfs_levels(spark: SparkSession, vertices: DataFrame, adj: DataFrame, focus: str, work_dir: str,
               max_depth: int | None = None) -> Iterator[tuple[int, DataFrame]]:
    """Yield (depth, vertices first reached at that depth) from ``focus`` outwards.

    Stops at ``max_depth`` or when a level is empty.  Each level is written
    under ``work_dir`` and read back before the next join.
    """
    level = _start(spark, vertices, focus)
    level.write.mode("errorifexists").parquet(f"{work_dir}/level=0")
    current = spark.read.parquet(f"{work_dir}/level=0")
    previous = current.limit(0)
    depth = 0
    yield 0, current
    while max_depth is None or depth < max_depth:
        depth += 1
        reached = _unseen(current.select(F.col("id").alias("src")).join(adj, "src").select(F.col("dst").alias("id")),
                          current, previous).withColumn("distance", F.lit(depth))
        reached.write.mode("errorifexists").parquet(f"{work_dir}/level={depth}")
        nxt = spark.read.parquet(f"{work_dir}/level={depth}")
        if nxt.isEmpty():
            return
        yield depth, nxt
        previous, current = current, nxt


def _unseen(candidates: DataFrame, current: DataFrame, previous: DataFrame) -> DataFrame:
    """Distinct candidate ids that are in neither of the last two levels.

    One aggregation by id over candidates and seen ids together replaces a
    distinct plus two anti-joins: one shuffle, reduced map-side.
    """
    tagged = (candidates.select("id", F.lit(0).alias("_seen"))
              .unionByName(current.select("id", F.lit(1).alias("_seen")))
              .unionByName(previous.select("id", F.lit(1).alias("_seen"))))
    return tagged.groupBy("id").agg(F.max("_seen").alias("_seen")).filter(F.col("_seen") == 0).select("id")


def distances(spark: SparkSession, vertices: DataFrame, adj: DataFrame, focus: str, work_dir: str,
              max_depth: int | None = None) -> DataFrame:
    """(id, kind, distance) of every vertex reachable within ``max_depth`` (all if None)."""
    for _ in bfs_levels(spark, vertices, adj, focus, work_dir, max_depth):
        pass
    reached = spark.read.parquet(work_dir)
    return reached.select("id", vertex_kind(F.col("id")).alias("kind"), "distance")


def ego_graph(reached: DataFrame, adj: DataFrame) -> DataFrame:
    """(id, kind, distance, neighbours) with neighbours restricted to ``reached``."""
    inside = reached.select("id")
    links = (adj.join(inside.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(inside.withColumnRenamed("id", "dst"), "dst", "left_semi")
             .groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("neighbours")))
    return (reached.join(links, reached.id == links.src, "left")
            .select("id", "kind", "distance",
                    F.coalesce("neighbours", F.array().cast(T.ArrayType(T.StringType()))).alias("neighbours")))


def induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges of ``edges`` with both ends among ``nodes`` (a one-column ``id`` frame)."""
    ids = nodes.select("id").distinct()
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select("src", "dst"))


def expand_paths(paths: DataFrame, adj: DataFrame, rounds: int = 1) -> DataFrame:
    """Extend each walk by every neighbour of its last vertex, ``rounds`` times."""
    for _ in range(rounds):
        paths = (paths.select("path", F.element_at("path", -1).alias("src")).join(adj, "src")
                 .select(F.concat("path", F.array("dst")).alias("path")))
    return paths.distinct()


def shortest_path(spark: SparkSession, vertices: DataFrame, adj: DataFrame, a: str, b: str,
                  work_dir: str) -> DataFrame:
    """One row (path, length): the lexicographically smallest shortest path a..b.

    The search keeps, per newly reached vertex, the smallest path to it.
    Among paths of equal length the smallest one to a vertex extends the
    smallest one to some predecessor, so keeping one path per vertex per level
    is exact.  ``[a]`` when a equals b; an empty path and null length when b
    is unreachable or either end is unknown.
    """
    schema = "path array<string>, length int"
    known = vertices.filter(F.col("id").isin(a, b)).select("id").distinct().count()
    if known < (1 if a == b else 2):
        return spark.createDataFrame([([], None)], schema)
    if a == b:
        return spark.createDataFrame([([a], 0)], schema)
    current = spark.createDataFrame([(a, [a])], "id string, path array<string>")
    previous = current.limit(0)
    depth = 0
    while True:
        depth += 1
        candidates = (current.withColumnRenamed("id", "src").join(adj, "src")
                      .select(F.col("dst").alias("id"), F.concat("path", F.array("dst")).alias("path"),
                              F.lit(0).alias("_seen")))
        seen = current.select("id").unionByName(previous.select("id")).select(
            "id", F.lit(None).cast("array<string>").alias("path"), F.lit(1).alias("_seen"))
        step = (candidates.unionByName(seen).groupBy("id")
                .agg(F.max("_seen").alias("_seen"), F.min("path").alias("path"))
                .filter(F.col("_seen") == 0).select("id", "path"))
        step.write.mode("errorifexists").parquet(f"{work_dir}/paths={depth}")
        nxt = spark.read.parquet(f"{work_dir}/paths={depth}")
        hit = nxt.filter(F.col("id") == F.lit(b))
        if not hit.isEmpty():
            return hit.select("path", F.lit(depth).alias("length"))
        if nxt.isEmpty():
            return spark.createDataFrame([([], None)], schema)
        previous, current = current, nxt


def describe_paths(paths: DataFrame) -> DataFrame:
    """(path, text): each walk told step by step in words.

    An actor-to-film step reads ``A actuó en "M"``; a film-to-actor step
    reads `` con B``, followed by ``, y `` unless B ends the walk.  Built with
    array functions over the walk, no per-row Python.
    """
    p = F.col("path")
    n = F.size(p)

    def piece(x: Column, i: Column) -> Column:
        nxt = F.element_at(p, i + 2)
        to_film = (vertex_kind(x) == ACTOR) & (vertex_kind(nxt) == MOVIE)
        to_actor = (vertex_kind(x) == MOVIE) & (vertex_kind(nxt) == ACTOR)
        tail = F.when(i + 2 == n, F.lit("")).otherwise(F.lit(", y "))
        return (F.when(to_film, F.concat(vertex_name(x), F.lit(' actuó en "'), vertex_name(nxt), F.lit('"')))
                .when(to_actor, F.concat(F.lit(" con "), vertex_name(nxt), tail))
                .otherwise(F.lit("")))

    steps = F.transform(F.slice(p, 1, F.greatest(n - 1, F.lit(0))), piece)
    return paths.select("path", F.array_join(steps, "").alias("text"))


def collaborators(edges: DataFrame, focus: str) -> DataFrame:
    """(actor, films): actors sharing at least one film with ``focus``, and how many.

    Only the focus actor's films are joined back to the edges, so the work is
    bounded by that actor's neighbourhood, not by the graph.
    """
    films = edges.filter(F.col("dst") == F.lit(focus)).select("src")
    return (edges.join(films, "src", "left_semi").filter(F.col("dst") != F.lit(focus))
            .groupBy(F.col("dst").alias("actor")).agg(F.count(F.lit(1)).alias("films")))
