"""Chat formatting, page extraction and vector search.

The turns and pages are made up for the tests.
"""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.llm.chat import format_conversations, locate_turns, marked_turns, read_marked_turns, unescape
from recordflow.llm.nearest import nearest
from recordflow.llm.pages import extract_main_text, main_text

pieces = st.lists(st.sampled_from(["\\", "#", "###", "</turn>", "\n", ": ", "é", "a", " "]), max_size=8).map("".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(pieces, pieces), max_size=5))
def test_marked_turns_round_trip(turns):
    formatted, spans, rewrites = locate_turns(turns, marked_turns)
    assert not rewrites
    assert read_marked_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for _, _, a, b in spans] == [text for _, text in turns]


def test_templates_that_rewrite_history_are_found():
    last_only = lambda turns: "".join(f"[{r}{'!' * (i == len(turns) - 1)}|{t}]" for i, (r, t) in enumerate(turns))
    assert locate_turns([("user", "a")], last_only)[2] is False
    assert locate_turns([("user", "a"), ("user", "b")], last_only)[2] is True


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "yes"), (1, 0, "user", None), (1, 1, "assistant", "yes"), (2, None, None, "x" * 5000), (2, 3, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in format_conversations(df).collect()}
    assert read_marked_turns(got[1]["formatted"]) == [("user", ""), ("assistant", "yes"), ("assistant", "yes")]
    assert read_marked_turns(got[2]["formatted"]) == [("", "x" * 5000), ("assistant", "")]
    assert len(got[2]["loss"]) == 1
    assert format_conversations(df.limit(0)).collect() == []


def test_main_text_of_pages(spark):
    article = "<nav>Menu</nav><div class='ad'>Buy</div><article><h1>T &amp; U &amp</h1><p><b>Bo<i>ld</i>\n  text<br><p>More &lt;p&gt;<aside>See</aside><form>Say</form><div class=comments>no</div></article><footer>F</footer>"
    rows = [(1, "http://a.x/1", article), (2, "http://a.x/2", None), (3, None, "plain < text"), (4, "http://b.x/", ""), (4, "http://b.x/", "")]
    rows += [(10 + i, f"http://c.x/{i}", f"<body><div>Site name</div><script>if (a<b) x()</script><div><p>Story {i}<p>ends</div></body>") for i in range(3)]
    rows += [(20, "http://d.x/", "<div>" * 3000 + "deep" + "</div>" * 3000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("other"))
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert got[1] == "T & U & Bold text More <p>"
    assert (got[2], got[3], got[4], got[20]) == ("", "plain < text", "", "deep")
    assert got[11].startswith("Story 1")
    assert "Site name" not in got[11]
    assert extract_main_text(df).count() == len(rows)
    assert extract_main_text(df.limit(0)).collect() == []


def test_template_lines_inside_articles_are_left_out(spark):
    share = "<ul class='tools'><li>Send it<li>Print it</ul><p>Read <b>more</b> in our app.</p>"
    page = "<article><h1>Title {0}</h1><p>Story <i>number</i> {0}, <a>told</a> at length.</p>{1}{2}</article>"
    rows = [(i, f"http://a.x/{i}", page.format(i, "<blockquote>Only here</blockquote>" * (i == 2), share)) for i in range(5)]
    # Versions of one article and copies of one page show no template.
    rows += [(10 + i, f"http://b.x/{i}", page.format("b" * 200, f"<p>v{i}</p>", share)) for i in range(4)]
    rows += [(20 + i, f"http://c.x/{i}", page.format("c", "", share)) for i in range(4)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Title 1 Story number 1, told at length."
    assert got[2] == "Title 2 Story number 2, told at length. Only here"
    assert got[11].startswith("Title bbb") and "v1" in got[11]
    assert got[20] == "Title c Story number c, told at length. Send it Print it Read more in our app."


def test_text_after_deep_nesting_stays_in_its_article():
    deep = "<div>" * 5000 + "<nav><div>menu</div></nav>deep" + "</div>" * 5000
    assert main_text(f"<div><article>{deep}<p>rest</p></article>after</div>", {}) == "deep rest"


def test_nearest_against_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(3000, 24)).astype("float32")
    x[7] = x[8] = x[9] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5050, [1.0, 2.0]), (5100, [None] * 24)]
    df = spark.createDataFrame(rows, "i long, v array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    got = {}
    for r in nearest(df, "i", "v", F.col("i") % 50 == 0).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
        assert abs(r["score"] - unit[r["query_id"]] @ unit[r["vec_id"]]) < 1e-12
    assert sorted(got) == list(range(0, 3000, 50))
    assert [got[50][k][0] for k in (1, 2, 3)] == [7, 8, 9]
    hits = 0
    for q, found in got.items():
        near = unit @ unit[q]
        near[q] = -2
        hits += len({v for v, _ in found.values()} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)
    assert nearest(df.where("i > 4999"), "i", "v", F.col("i") % 50 == 0).collect() == []
    assert nearest(df.where("i in (50, 51)"), "i", "v", F.col("i") % 50 == 0).count() == 1
