"""Main text of pages, tool calls and toxicity, over rows made up for the tests."""

from __future__ import annotations

import json
import random
import zlib

import pytest

from dockwise.llm import html, toolcalls, toxicity
from tests.llm.rows import documents, prose, saved, texts

PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
<div class="menu-2"><ul><li>Home</li></ul></div><div id="cookie-notice">We use cookies</div>
<div class="post-{n} entry"><h1>Fish &amp; chips</h1><p>One <b>bold</b>word<br>two<p>{text}
<form>name <input> send</form><div class="comments"><p>Nice!<div>inner</div></div></div>
<div class="teaser">{teaser}</div><footer>end</footer></body>"""


def test_main_text_follows_the_host(spark):
    long, short = " ".join(prose(1, 80)), "Short one."
    rows = [(i, f"http://a.example/{i}", PAGE.format(n=i, text=long, teaser="See more")) for i in range(5)]
    rows += [(5, "http://a.example/5", PAGE.format(n=5, text=short, teaser=long))]  # its own vote would be the teaser
    rows += [(6, None, "<p>a&nbsp;b\n c</p>d"), (7, "x", None), (8, "http://b.example", ""), (8, "http://b.example", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' AS path", "'y' AS host")
    got = sorted((r["page_id"], r["text"]) for r in html.main_texts(pages).collect())
    want = [(i, f"Fish & chips One boldword two {long}") for i in range(5)]
    assert got == want + [(5, f"Fish & chips One boldword two {short}"), (6, "a b c d"), (7, ""), (8, ""), (8, "")]
    assert html.main_texts(pages.where("false")).collect() == []


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>t</title><body><p>one<p>two</body>",
        "<head><meta charset=x><p>one<p>two",
        '<div><p class="ad">buy<p>one</p><p>two</p></div>',
        '<ul><li class="share">buy<li>one<li>two</ul>',
        """<p>one</p><div class="ad"><script>document.write('<div>')</script></div><p>two</p>""",
        '<div><div><div class="ad">buy<span></div></div><p>one</p></div><p>two</p>',
        '<p>one <span class="ad">buy</p><p>two</p>',
        '<table><tr><td class="ad">buy<td>one<tr><td>two</table>',
    ],
)
def test_unwanted_elements_end_where_html_ends_them(page):
    assert [text for _, text, _ in html.blocks(page)[0]] == ["one", "two"]


def test_articles_stay_whole(spark):
    intro, body, rest = (" ".join(prose(seed, n)) for seed, n in ((1, 20), (2, 140), (3, 40)))
    page = "<body><{0}><h1>Title</h1><p>{1}</p><div class=body><p>{2}</p></div><section><p>{3}</p></section></{0}><div class=teaser>See more</div></body>"
    table = f"<table><tr><td>{intro}</table>"
    rows = [(i, "http://a.example/", page.format("article", intro, body, rest + table)) for i in range(3)]
    rows += [(3, "http://a.example/", f"<body><article><table>{f'<tr><td>{body}' * 50}</table></article></body>")]
    rows += [(4, "http://b.example/", page.format("div", intro, body, rest))]
    got = {r["page_id"]: r["text"] for r in html.main_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    whole = f"Title {intro} {body} {rest}"
    assert got == {**dict.fromkeys(range(3), f"{whole} {intro}"), 3: " ".join([body] * 50), 4: whole}


TEXT = " ".join(prose(5, 80))
FORMS = {
    "a class names the subject": ("<div class='post category-social'><h1>T</h1><p>{0}</p></div>", "T {0}"),
    "an id names the subject": ("<div id='search-engines'><h2>T</h2><p>{0}</p></div>", "T {0}"),
    "a class names the columns": ("<div class='content-sidebar-wrap'><main><p>{0}</p></main><div class='sidebar'><p>{0}</p></div></div>", "{0}"),
    "short title and lead": ("<div class='post'><h3>My title</h3><p>Short lead.</p><div class='body'><p>{0}</p></div></div>", "My title Short lead. {0}"),
    "short last block": ("<div><div class='body'><p>{0}</p></div><p>The end.</p></div>", "{0} The end."),
    "the article's own header": ("<article><header class='entry-header'><h1>T</h1></header><p>{0}</p><footer>By A</footer></article>", "T {0} By A"),
    "a header without article tag": ("<div class='entry'><div class='entry-header'>T</div><div><p>{0}</p></div></div>", "T {0}"),
    "comments longer than the text": ("<div class='post'><p>{0}</p></div><div class='comments'><article><p>{0}</p><p>{0}</p></article></div>", "{0}"),
    "related articles beside the text": ("<article><p>{0}</p></article><div class='related'><article><p>{0}</p><p>{0}</p></article></div>", "{0}"),
    "a long notice": ("<div id='cookie-notice'><p>{0}</p><p>{0}</p></div><div><p>{0}</p></div>", "{0}"),
    "an article inside a marked element": ("<div class='promo'><article><p>{0}</p></article></div><div class='menu'>{0}</div>", "{0}"),
}


@pytest.mark.parametrize("form", FORMS)
def test_page_forms_keep_the_whole_article_and_nothing_else(form):
    page, text = FORMS[form]
    around = f"<html><body><header>Site</header><nav><a>Home</a></nav><div class='ad'>Buy</div>{page.format(TEXT)}<footer>end</footer>"
    found, elements = html.blocks(around)
    assert html.text_under(found, elements, html.container(found, elements)[0]) == text.format(TEXT)


def test_a_very_long_page():
    words = " ".join(prose(6, 300))
    found, elements = html.blocks("<article>" + f"<p>{words}</p>" * 1000 + "</article>")
    assert html.text_under(found, elements, html.container(found, elements)[0]) == " ".join([words] * 1000)


def test_tool_calls(spark):
    calls = [
        ("c", "3", "2", 3, "add", '{"b": 2.0, "a": 1}'),
        ("c", "2", "1", 9, "add", '{"a": "x", "z": 1}'),
        ("c", "1", None, 1, "add", '{"a": 1'),
        ("c", "1", None, 1, "add", '{"a": 1'),
        ("c", "4", "5", 1, "lost", "{}"),
        ("c", "5", "4", 2, "add", None),
        ("c", "6", "no such", 5, "add", '{"a": 1, "b": [1]}'),
        (None, "7", None, 1, "add", "{}"),
    ]
    results = [("c", "3", 5, "later"), ("c", "3", 4, "three"), ("c", "9", 4, "no call"), ("d", "2", 4, "other")]
    tools = [("add", "a", "integer", True), ("add", "b", "number", False)]
    found = toolcalls.linked_calls(
        spark.createDataFrame(calls, "conv_id string, call_id string, after string, turn int, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, call_id string, turn int, content string"),
        spark.createDataFrame(tools, "tool string, parameter string, type string, required boolean"),
    ).collect()
    assert [(r["call_id"], r["step"], r["answered"], r["problems"]) for r in found] == [
        ("1", 1, False, ["arguments are not a JSON object"]),
        ("6", 1, False, ["not number: b"]),
        ("2", 2, False, ["not integer: a", "unknown z"]),
        ("3", 3, True, []),
        ("4", None, False, ["unknown tool"]),
        ("5", None, False, ["arguments are not a JSON object"]),
    ]
    assert found[3]["message"] == '{"arguments":{"a":1,"b":2},"id":"3","name":"add","result":"three"}'
    assert json.loads(found[0]["message"])["arguments"] == ['{"a": 1']


def test_long_chain_is_ordered(spark):
    calls = spark.range(300).selectExpr(
        "1 AS conv_id", "CAST(id AS STRING) AS call_id", "CAST(id - 1 AS STRING) AS after"
    )
    steps = {r["call_id"]: r["step"] for r in toolcalls.chain_steps(calls).collect()}
    assert steps == {str(i): i + 1 for i in range(300)}


@pytest.fixture(scope="module")
def toxic_folder(spark, tmp_path_factory):
    """Every eighth text holds one of a few marked words; half of those texts are labelled."""
    pick, own, labels = random.Random(4), {}, []
    for i in range(1500):
        words = prose(i, 60)
        if i % 8 == 0:
            words[pick.randrange(60)] = pick.choice(["zorkish", "zorkful", "blatz"])
        own[i] = " ".join(words)
        if i % 2 == 0 or i % 16 == 0:
            labels.append((i, int(i % 8 == 0)))
    own |= {2000: None, 2001: ""}
    return saved(
        str(tmp_path_factory.mktemp("toxic")),
        documents=documents(spark, own),
        labels=spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    )


def test_toxicity_on_held_out_texts(spark, toxic_folder):
    rows = toxicity.run_toxicity(spark, toxic_folder).collect()
    assert len(rows) == 1502 and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    judged = [(r["predicted"], int(r["doc_id"] % 8 == 0)) for r in rows if r["held_out"] and r["doc_id"] < 1500]
    assert sum(p == y for p, y in judged) >= 0.97 * len(judged)


def test_toxicity_without_confirmed_texts(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    docs = documents(spark)
    scores = {r["score"] for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == 1 and abs(scores.pop() - toxicity.PRIOR) < 1e-9
    assert len(texts()) == docs.count()
