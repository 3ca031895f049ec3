"""Page field extraction on hand-written pages."""

from marquee.functions.html import page_fields
from marquee.operators import pages as pg

# A made-up film page for the test.
FULL = """<html><head><title>Tom &amp; Jerry</title>
<meta name="description" content="A cat &amp; a mouse">
<script>var s = "<a class='cast-name'>Fake</a><span class='detail-value'>$9</span>";</script></head>
<body><a class="cast-name" href="/1">  Tom  </a>
<a class="other cast-name"><span>Jerry</span> Mouse</a><a class="crew-name">Crew</a>
<span class="label">Budget</span><span class="detail-value">$1,234,000 (estimated)</span></body></html>"""


def test_full_page():
    f = page_fields(FULL)
    assert f == {"title": "Tom & Jerry", "description": "A cat & a mouse", "cast": ["Tom", "Jerry Mouse"],
                 "budget": 1234000}


def test_missing_parts_give_nulls():
    f = page_fields("<html><body><p>nothing</p></body></html>")
    assert f == {"title": None, "description": None, "cast": [], "budget": None}


def test_spanish_label_euro_and_label_without_span():
    assert page_fields('<span>Presupuesto</span><span class="detail-value">$5,000</span>')["budget"] == 5000
    assert page_fields('<span>Budget</span><span class="detail-value">€5.000</span>')["budget"] is None
    assert page_fields('<span>Budget</span><p>none</p>')["budget"] is None
    english_first = '<b>Presupuesto</b><span class="detail-value">$1</span><b>Budget</b>' \
                    '<span class="detail-value">$2</span>'
    assert page_fields(english_first)["budget"] == 2


def test_job_over_a_table(spark):
    pages = spark.createDataFrame([(1, "u1", FULL), (2, "u1", "<title>x</title>"), (3, "u3", None)],
                                  "page_id long, url string, html string")
    fields = {r.page_id: r for r in pg.page_fields(pages).collect()}
    assert fields[1].cast == ["Tom", "Jerry Mouse"] and fields[2].title == "x" and fields[3].title is None
    urls = spark.createDataFrame([("u1",), ("u9",)], "url string")
    got = sorted(tuple(r) for r in pg.gather_cast(urls, pg.page_fields(pages)).collect())
    assert got == [("u1", 1, 0, "Tom"), ("u1", 1, 1, "Jerry Mouse")]
