"""Influence scores in the film-actor graph: the chance of meeting a vertex on an endless random walk.

A walker follows a random link with probability ``follow`` and otherwise
jumps to any vertex; from a vertex without links it always jumps.  All scores
add up to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLLOW = 0.85
# Largest relative change that a further round may still make.
TOLERANCE = 1e-5
MOST_ROUNDS = 60


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def influence(vertices: DataFrame, edges: DataFrame, work_dir: str, follow: float = FOLLOW,
              tolerance: float = TOLERANCE) -> DataFrame:
    """(id, score) of every vertex, from vertices (id) and distinct edges (src film, dst actor).

    Vertices without links all score alike, and that score has a closed form;
    so what they hand on is known before the search starts.  Every link joins
    a film and an actor, so films' scores follow from the actors', and only
    the latter are kept between rounds.

    Plain repetition gains a fixed factor per round.  Since links go both
    ways, the gain can be squared without more joins: each round also moves
    along the direction of the earlier ones (Chebyshev acceleration), which
    takes about 10 rounds instead of 40.  Each round is written to
    ``work_dir``, so a lost executor repeats one round.
    """
    films = edges.groupBy("src").agg(F.count(F.lit(1)).alias("films_links"))
    actors = _kept(edges.groupBy("dst").agg(F.count(F.lit(1)).alias("actors_links")), f"{work_dir}/actors")
    links = _kept(edges.select("src", "dst").join(films, "src").join(actors, "dst"), f"{work_dir}/links")
    total = vertices.count()
    if not total:
        return vertices.select("id", F.lit(None).cast("double").alias("score"))
    linked = films.count() + actors.count()
    alone = (1 - follow) / (total - follow * (total - linked))
    # What every vertex gets from jumps, those from unlinked vertices included.
    jump = (1 - follow + follow * (total - linked) * alone) / total

    def pass_on(scores: DataFrame, to: str, links_of_sender: str) -> DataFrame:
        """Scores after one step along the links, from (sender id, score)."""
        return (links.join(scores, scores.columns[0]).groupBy(to)
                .agg((F.lit(jump) + follow * F.sum(F.col("score") / F.col(links_of_sender))).alias("score")))

    def film_scores(state: DataFrame) -> DataFrame:
        return pass_on(state.select("dst", "score"), "src", "actors_links")

    # The two steps' gains lie between 0 and follow**2; the middle and half-width of what is left to solve.
    middle, half = 1 - follow ** 2 / 2, follow ** 2 / 2
    state = _kept(actors.select("dst", (F.lit(jump) * (1 + F.col("actors_links"))).alias("score"), F.lit(0.0).alias("move")),
                  f"{work_dir}/round=0")
    stride = 0.0
    for done in range(MOST_ROUNDS):
        onward = pass_on(film_scores(state), "dst", "films_links").withColumnRenamed("score", "next")
        if done:
            keep = 0.5 * (half * stride) ** 2 if done == 1 else (half * stride / 2) ** 2
            stride = 1 / (middle - keep / stride)
        else:
            keep, stride = 0.0, 1 / middle
        change: Column = F.col("next") - F.col("score")
        move = change + keep * F.col("move")
        state = _kept(state.join(onward, "dst").select(
            "dst", (F.col("score") + stride * move).alias("score"), move.alias("move"), F.abs(change / F.col("next")).alias("change")),
            f"{work_dir}/round={done + 1}")
        if (state.agg(F.max("change")).first()[0] or 0.0) <= tolerance:
            break
    of_films = film_scores(state)
    # One plain step more keeps every score above the jump's share.
    of_actors = pass_on(of_films, "dst", "films_links")
    found = of_films.withColumnRenamed("src", "id").unionByName(of_actors.withColumnRenamed("dst", "id"))
    return vertices.select("id").join(found, "id", "left").select("id", F.coalesce("score", F.lit(alone)).alias("score"))
