"""Response parsing equals a plain-Python parse of the same landed bodies."""

import datetime as dt

import pytest

from tests import brute
from tests.conftest import data_dir
from ticketlens.plans import news_jobs
from ticketlens.sources import responses as R
from ticketlens.sources import schemas
from ticketlens.sources.tables import TableSource, TableStore


def _rows(spark, sf):
    return [r.asDict() for r in TableSource(spark, data_dir(sf)).responses().collect()]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_news_counts_match_plain_parse(spark, sf, scratch_dir):
    rows = brute.unique_responses(_rows(spark, sf), "news")
    expected = {}
    expected_rejects = {}
    for r in rows:
        n = brute.page_count(r["body"])
        if n is None:
            expected_rejects[r["response_id"]] = (r["team"], "failed_fetch" if r["body"] is None else "no_count")
        else:
            expected[r["response_id"]] = (r["team"], n, r["fetched_at"] - dt.timedelta(days=10), r["fetched_at"])
    got = news_jobs.record_article_counts(spark, data_dir(sf), store=TableStore(spark, scratch_dir))
    assert {r.response_id: (r.team, r["count"], r.begin_time, r.end_time) for r in got.collect()} == expected
    rej = news_jobs.news_ingest_rejects(spark, data_dir(sf))
    assert {r.response_id: (r.team, r.reason) for r in rej.collect()} == expected_rejects


def _one(spark, body, kind="listings"):
    df = spark.createDataFrame(
        [("r1", kind, 7, None, None, dt.datetime(2026, 3, 1, 12, 0), body)],
        "response_id string, kind string, event_id bigint, genre_id bigint, team string, "
        "fetched_at timestamp_ntz, body string",
    )
    return R.parsed_responses(df, kind)


def test_listing_edge_documents(spark):
    # Made-up listing documents: a missing zone, an empty seats element, repeats, long and non-ASCII text.
    long_section = "Lower Level " + "x" * 70
    body = (
        "<response><result name='response'>"
        "<doc><float name='curr_price'>92.3</float><str name='section'>Sección Baja 105</str>"
        "<str name='seats'/><str name='zonedesc'> Lower &amp; Upper </str><str name='row_desc'>C</str></doc>"
        "<doc><float name='curr_price'>10</float><str name='section'>A 1</str><str name='seats'>1</str>"
        "<str name='row_desc'>D</str></doc>"
        f"<doc><str name='row_desc'>E</str><str name='section'>{long_section}</str><str name='section'>second</str>"
        "<str name='seats'>3,4</str><str name='zonedesc'>Z</str><float name='curr_price'>N/A</float></doc>"
        "</result></response>"
    )
    parsed = _one(spark, body)
    rows = R.listing_rows(parsed).orderBy("row_index").collect()
    assert [r.row_index for r in rows] == [0, 1]
    assert str(rows[0].price) == "92.30" and rows[0].seats == "" and rows[0].zone == " Lower & Upper "
    assert rows[0].section == "Sección Baja 105"
    assert rows[1].price is None and rows[1].section == long_section[:63]
    rejects = R.listing_rejects(parsed).collect()
    assert [(r.doc_position, r.reason) for r in rejects] == [(1, "incomplete_document")]


@pytest.mark.parametrize("body,reason", [
    (None, "failed_fetch"),
    ("<response><result name='response'><doc><float name='curr_price'>1", "malformed_body"),
    ("not xml", "malformed_body"),
])
def test_bad_bodies_are_rejected(spark, body, reason):
    parsed = _one(spark, body)
    assert R.listing_rows(parsed).count() == 0
    assert [(r.doc_position, r.reason) for r in R.listing_rejects(parsed).collect()] == [(None, reason)]


def test_empty_result_gives_nothing(spark):
    parsed = _one(spark, "<response><result name='response' numFound='0'/></response>")
    assert R.listing_rows(parsed).count() == 0 and R.listing_rejects(parsed).count() == 0


@pytest.mark.parametrize("html,count", [
    ('<div class="mod-paginator mod-results mod-results-header">42 Results</div>', 42),
    ('<div class="mod-paginator mod-results mod-results-header"><span>42</span> Results</div>', 42),
    ('<div class="mod-paginator mod-results mod-results-header">1,234 Results</div>', None),
    ('<script>x="<div class=\\"mod-paginator mod-results mod-results-header\\">9 Results</div>"</script>'
     '<!-- <div class="mod-paginator mod-results mod-results-header">8 Results</div> -->'
     '<div class="mod-paginator mod-results">Page 1</div>'
     '<div class="mod-paginator mod-results mod-results-header"> 7 Results</div>', 7),
    ("<p>no header<br></p>", None),
])
def test_results_header_count(spark, html, count):
    df = spark.createDataFrame([(html,)], "body string")
    assert df.select(R.results_header_count(df["body"])).first()[0] == count
    assert brute.page_count(html) == count


@pytest.mark.parametrize("html,count", [
    ("<div id='x' class='mod-paginator mod-results mod-results-header'>42 Results</div>", 42),
    ('<div class="MOD-PAGINATOR mod-results mod-results-header">42 Results</div>', None),
    ('<DIV CLASS="mod-paginator mod-results mod-results-header"><div></div><div>42</div> Results</DIV>', 42),
    ('<div class="mod-paginator mod-results mod-results-header"></div><div>42 Results</div>', None),
    ('<div class="mod-paginator mod-results mod-results-header">42\n7 Results</div>', None),
    ('<div class="mod-paginator mod-results mod-results-header">42 Results', 42),
])
def test_results_header_markup(spark, html, count):
    df = spark.createDataFrame([(html,)], "body string")
    assert df.select(R.results_header_count(df["body"])).first()[0] == count


# Made-up bodies that are unusual but well-formed, each with two documents.
WELL_FORMED = {
    "doctype": '<!DOCTYPE response [<!ENTITY x "y">]><response>{}</response>',
    "trailing instruction": "<response>{}</response><?done now?><!-- end -->",
    "inner root name": "<response><response/>{}<response></response></response>",
    "closing tag in CDATA": "<response><note><![CDATA[</response>]]></note>{}</response>",
    "deeper": "<response><a><b><result>{}</result></b></a></response>",
    "namespace": '<response xmlns="urn:x">{}</response>',
}


@pytest.mark.parametrize("shell", WELL_FORMED.values(), ids=WELL_FORMED)
def test_well_formed_bodies_are_read(shell):
    docs = R.read_documents(shell.format('<doc><str name="s">a <b>at</b> <!-- c -->b</str><str name="s">2</str></doc><doc/>'))
    assert docs == [({"str:s": "a at b"}, {}), ({}, {})]


def test_documents_anywhere_and_malformed_bodies():
    assert R.read_documents('<doc><arr name="ids"><str>1</str><int>2</int><str/></arr></doc>') == [({"arr:ids": "12"}, {"ids": ["1", ""]})]
    assert len(R.read_documents("<r><doc><x><doc/></x></doc></r>")) == 2
    assert R.read_documents("<response/>") == []
    for body in ("", " ", "text", "<a>", "<a/><b/>", "<a/>rest", "<a><b></a></b>", "<a>&nope;</a>", "<a b=1/>"):
        assert R.read_documents(body) is None, body


def test_only_repeated_bodies_move(spark):
    at = dt.datetime(2026, 1, 2)
    rows = [(f"r{i % 5}", "listings", 1, None, None, at, f"<r>{i % 5}</r>") for i in range(7)]
    unique = R.unique_responses(spark.createDataFrame(rows, schemas.RESPONSES), "listings")
    assert sorted(r.response_id for r in unique.collect()) == [f"r{i}" for i in range(5)]
    plan = unique._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [response_id") <= 3 and "LeftAnti" in plan and "LeftSemi" in plan
    single = R.unique_responses(spark.createDataFrame(rows[:5], schemas.RESPONSES))
    assert "Aggregate" not in single._jdf.queryExecution().optimizedPlan().toString()
