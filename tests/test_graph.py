"""Graph searches against a plain breadth-first search, on a small hand-made graph."""

import collections

from marquee.operators import graph as gr
from marquee.sources.tables import SCHEMAS

NBSP = "\u00a0"
# Made-up movie lines for the test: (line_no, title, score, actor 1, actor 2, actor 3).
LINES = [
    (1, "M1" + NBSP, "7.0", "A", "B", None),
    (2, "M2" + NBSP, "6.0", "B", "C", None),
    (3, "M3" + NBSP, "5.0", "A", "D", None),
    (4, "M4" + NBSP, "x", "D", "C", "E"),
    (5, "M1" + NBSP, "8.5", None, None, None),
    (6, "Lonely" + NBSP, "1.0", None, None, None),
    (7, "M5" + NBSP, None, "F", "G", None),
    (8, "A" + NBSP, "2.0", "A", None, None),
]


def raw(spark):
    cols = SCHEMAS["movie_rows"].fieldNames()
    rows = []
    for n, t, s, a1, a2, a3 in LINES:
        r = dict(line_no=n, movie_title=t, imdb_score=s, actor_1_name=a1, actor_2_name=a2, actor_3_name=a3,
                 movie_imdb_link="l")
        rows.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(rows, SCHEMAS["movie_rows"])


def python_bfs(adj, focus):
    dist = {focus: 0}
    q = collections.deque([focus])
    while q:
        u = q.popleft()
        for v in sorted(adj[u]):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


def graph(spark, scratch):
    vertices, edges = gr.build_graph(raw(spark))
    vertices.write.parquet(f"{scratch}/v")
    edges.write.parquet(f"{scratch}/e")
    v, e = spark.read.parquet(f"{scratch}/v"), spark.read.parquet(f"{scratch}/e")
    adj = collections.defaultdict(set)
    for r in e.collect():
        adj[r.src].add(r.dst)
        adj[r.dst].add(r.src)
    return v, e, adj


def test_vertices_scores_and_symmetry(spark, scratch):
    v, e, adj = graph(spark, scratch)
    got = {r.id: (r.kind, r.name, r.imdb_score, r.neighbours) for r in gr.with_neighbours(v, gr.adjacency(e)).collect()}
    assert got["movie:M1"][2] == 8.5 and got["movie:M4"][2] is None
    assert got["movie:Lonely"][3] == []
    assert "actor:A" in got and "movie:A" in got
    for vid, (_, _, _, nb) in got.items():
        assert nb == sorted(adj[vid])
        for other in nb:
            assert vid in got[other][3]


def test_distances_match_python_bfs(spark, scratch):
    v, e, adj = graph(spark, scratch)
    got = {r.id: r.distance for r in gr.distances(spark, v, gr.adjacency(e), "actor:A", f"{scratch}/s").collect()}
    assert got == python_bfs(adj, "actor:A")
    assert gr.distances(spark, v, gr.adjacency(e), "actor:Nobody", f"{scratch}/u").count() == 0
    zero = gr.distances(spark, v, gr.adjacency(e), "actor:A", f"{scratch}/z", max_depth=0).collect()
    assert [(r.id, r.distance) for r in zero] == [("actor:A", 0)]


def test_ego_graph_neighbours_stay_inside(spark, scratch):
    v, e, adj = graph(spark, scratch)
    adjdf = gr.adjacency(e)
    reached = gr.distances(spark, v, adjdf, "actor:A", f"{scratch}/s", max_depth=2)
    ego = {r.id: r.neighbours for r in gr.ego_graph(reached, adjdf).collect()}
    inside = {k for k, d in python_bfs(adj, "actor:A").items() if d <= 2}
    assert set(ego) == inside
    assert all(nb == sorted(adj[k] & inside) for k, nb in ego.items())


def test_shortest_path_is_smallest_among_shortest(spark, scratch):
    v, e, adj = graph(spark, scratch)
    adjdf = gr.adjacency(e)
    row = gr.shortest_path(spark, v, adjdf, "actor:A", "actor:C", f"{scratch}/p1").first()
    # Two shortest paths: A-M1-B-M2-C and A-M3-D-M4-C; the first is smaller.
    assert row.path == ["actor:A", "movie:M1", "actor:B", "movie:M2", "actor:C"] and row.length == 4
    same = gr.shortest_path(spark, v, adjdf, "actor:A", "actor:A", f"{scratch}/p2").first()
    assert (same.path, same.length) == (["actor:A"], 0)
    apart = gr.shortest_path(spark, v, adjdf, "actor:A", "actor:F", f"{scratch}/p3").first()
    assert (apart.path, apart.length) == ([], None)
    unknown = gr.shortest_path(spark, v, adjdf, "actor:A", "actor:Zed", f"{scratch}/p4").first()
    assert (unknown.path, unknown.length) == ([], None)


def test_expand_and_describe_paths(spark, scratch):
    v, e, adj = graph(spark, scratch)
    start = spark.createDataFrame([(["actor:B"],)], "path array<string>")
    walks = gr.expand_paths(start, gr.adjacency(e), 2)
    expected = {("actor:B", m, a) for m in adj["actor:B"] for a in adj[m]}
    assert {tuple(r.path) for r in walks.collect()} == expected
    four = spark.createDataFrame([(["actor:A", "movie:M1", "actor:B", "movie:M2", "actor:C"],), (["movie:M1", "actor:B"],)],
                                 "path array<string>")
    texts = {tuple(r.path): r.text for r in gr.describe_paths(four).collect()}
    assert texts[("actor:A", "movie:M1", "actor:B", "movie:M2", "actor:C")] == \
        'A actuó en "M1" con B, y B actuó en "M2" con C'
    assert texts[("movie:M1", "actor:B")] == " con B"


def test_induced_subgraph_keeps_edges_inside(spark, scratch):
    v, e, adj = graph(spark, scratch)
    nodes = spark.createDataFrame([("actor:A",), ("movie:M1",), ("movie:M3",), ("actor:B",), ("ghost",)], "id string")
    got = sorted(tuple(r) for r in gr.induced_subgraph(e, nodes).collect())
    assert got == [("movie:M1", "actor:A"), ("movie:M1", "actor:B"), ("movie:M3", "actor:A")]
