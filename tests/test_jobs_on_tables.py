"""Jobs without a SQL statement, checked on the real tables against plain Python."""

import collections
import html
import re

import pytest

from marquee.functions.text import NO_BREAK_SPACE
from marquee.plans import graph, integrity, movies, pages
from marquee.session import new_run_dir
from tests.helpers import duck_tables


def python_graph(tables_dir):
    con = duck_tables(tables_dir)
    adj = collections.defaultdict(set)
    for src, dst in con.execute(graph.GRAPH_CTE + "SELECT src, dst FROM edges").fetchall():
        adj[src].add(dst)
        adj[dst].add(src)
    return adj


def bfs(adj, focus):
    dist = {focus: 0}
    queue = collections.deque([focus])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def smallest_shortest(adj, a, b):
    best, frontier = {a: [a]}, [a]
    while frontier and b not in best:
        nxt = {}
        for u in frontier:
            for v in adj[u]:
                if v in best:
                    continue
                path = best[u] + [v]
                if v not in nxt or [x.encode() for x in path] < [x.encode() for x in nxt[v]]:
                    nxt[v] = path
        best.update(nxt)
        frontier = list(nxt)
    return best.get(b, [])


def test_graph_searches_match_python(spark, small_dir):
    adj = python_graph(small_dir)
    focus = max((v for v in adj if v.startswith("actor:")), key=lambda v: (len(adj[v]), v))
    dist = bfs(adj, focus)
    got = {r.id: (r.kind, r.distance) for r in graph.actor_distances(spark, small_dir, focus).collect()}
    assert got == {k: (k.split(":", 1)[0], d) for k, d in dist.items()}
    ego = {r.id: r.neighbours for r in graph.ego_graph(spark, small_dir, focus, 2).collect()}
    inside = {k for k, d in dist.items() if d <= 2}
    assert ego == {k: sorted(adj[k] & inside) for k in inside}
    at_two = {r.id for r in graph.nodes_at_depth(spark, small_dir, focus, 2).collect()}
    assert at_two == {k for k, d in dist.items() if d == 2}
    far = max(dist, key=lambda k: (dist[k], k))
    row = graph.shortest_path(spark, small_dir, focus, far).first()
    assert row.path == smallest_shortest(adj, focus, far) and row.length == dist[far]


def test_described_walks_name_every_step(spark, small_dir):
    adj = python_graph(small_dir)
    focus = max((v for v in adj if v.startswith("actor:")), key=lambda v: (len(adj[v]), v))
    rows = graph.describe_paths(spark, small_dir, focus, 2).collect()
    assert {tuple(r.path) for r in rows} == {(focus, m, a) for m in adj[focus] for a in adj[m]}
    for r in rows:
        a, m, b = (x.split(":", 1)[1] for x in r.path)
        assert r.text == f'{a} actuó en "{m}" con {b}'


def test_nested_collaborations_match_pair_counts(spark, small_dir):
    con = duck_tables(small_dir)
    pairs = con.execute(movies.CLEAN_MOVIES_CTE + "SELECT actor_1_name, coalesce(director_name, '-1'), count(*) "
                        "FROM clean GROUP BY 1, 2").fetchall()
    expected = collections.defaultdict(dict)
    for actor, director, n in pairs:
        expected[actor][director] = n
    got = {r.actor: dict(r.directors) for r in movies.actor_director_collaborations_nested(spark, small_dir).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_page_titles_and_budgets_match_a_plain_scan(spark, request, tables):
    small_dir = request.getfixturevalue(tables)
    con = duck_tables(small_dir)
    stored = dict(con.execute("SELECT page_id, html FROM film_pages").fetchall())
    fields = {r.page_id: r for r in pages.film_page_fields(spark, small_dir).collect()}
    assert set(fields) == set(stored)
    for page_id, text in stored.items():
        body = re.sub(r"<script.*?</script>", "", text, flags=re.S)
        title = re.search(r"<title>(.*?)</title>", body, flags=re.S)
        assert fields[page_id].title == (html.unescape(title.group(1)) if title else None)
        label = re.search(r">(Budget)<", body) or re.search(r">(Presupuesto)<", body)
        budget = None
        if label:
            span = re.search(r'<span class="detail-value">([^<]*)</span>', body[label.end():])
            if span and re.fullmatch(r"\$[0-9,]*[0-9][0-9,]*", span.group(1).split(" ", 1)[0]):
                budget = int(span.group(1).split(" ", 1)[0][1:].replace(",", ""))
        assert fields[page_id].budget == budget


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_gather_cast_lists_every_name_of_listed_pages(spark, request, tables):
    small_dir = request.getfixturevalue(tables)
    con = duck_tables(small_dir)
    links = {r[0] for r in con.execute(movies.CLEAN_MOVIES_CTE + "SELECT DISTINCT movie_imdb_link FROM clean")
             .fetchall()}
    fields = pages.film_page_fields(spark, small_dir).collect()
    expected = sorted((r.url, r.page_id, i, name) for r in fields if r.url in links for i, name in enumerate(r.cast))
    got = sorted(tuple(r) for r in pages.gather_cast(spark, small_dir).collect())
    assert got == expected
    assert all(NO_BREAK_SPACE not in name and name == name.strip() for _, _, _, name in got)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_validated_load_keeps_laws(spark, request, tables):
    small_dir = request.getfixturevalue(tables)
    out = new_run_dir(spark, "validated-load-test")
    summary = {(r.table_name, r.reason): r.rows for r in integrity.event_tables_load(spark, small_dir, out).collect()}
    con = duck_tables(small_dir)
    for table in ("venues", "activities", "artists", "attendees", "shows", "bookings"):
        total = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        assert sum(n for (t, _), n in summary.items() if t == table) == total
        accepted = spark.read.parquet(f"{out}/{table}/outcome=accepted")
        key = integrity.ig.PRIMARY_KEYS[table]
        assert accepted.count() == accepted.select(*key).distinct().count()
    requests = con.execute("SELECT count(*) FROM attendance").fetchall()[0][0]
    assert sum(n for (t, _), n in summary.items() if t == "attendance") == requests
    seated = spark.read.parquet(f"{out}/attendance/outcome=accepted")
    assert seated.where("requested_at IS NULL").isEmpty()
    assert seated.count() == seated.select("show_id", "attendee_id").distinct().count()
    reasons = {r for (_, r) in summary if r is not None}
    assert reasons <= {"not_null", "length", "capacity", "fee", "email", "phone_digits", "phone_length",
                       "missing_venues", "missing_activities", "missing_artists", "before_activity",
                       "duplicate_key", "unknown_show", "unknown_attendee", "duplicate", "full", "repeated_request"}
