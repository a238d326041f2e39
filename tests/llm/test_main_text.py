"""Main texts of made-up pages, and the cut against all labellings."""

import itertools
import random

from quoteflow.llm import main_text

LONG = "This paragraph has quite a few words, as those of an article do, and it ends here."
PAGE = f"""<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var a="</p><p>no";</script></head><body class="page">
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li><li>Plain entry</li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">{LONG}</div>
<article><h1>A  title&nbsp;&lt;1&gt;</h1><p>{LONG}<br>More <b>bold</b>text.<p>Short.<div class='ad'>{LONG}</div><p>5 < 6 &amp;amp; so</p>
<section id="comments"><p>{LONG}</p></section></article><aside><p>{LONG}</p></aside><form><p>{LONG}</p><input name=x></form><footer>&copy; {LONG}</footer></body></html>"""


def test_only_the_article_stays(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (None, "u", ""), (1, "u", "<p>unclosed <b"), (5, "u", f"<div>{LONG}</div>")], "page_id long, url string, html string")
    rows = main_text.extracted(pages.withColumn("text", pages["url"])).collect()
    assert rows[0].text == f"A title <1>\n{LONG} More boldtext.\nShort.\n5 < 6 &amp; so"
    assert [r.text for r in rows[1:3]] == ["", ""] and rows[4].text == LONG
    assert all(r.n_chars == len(r.text) for r in rows) and len(rows) == 5


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(3)
    for _ in range(60):
        n = draw.randrange(1, 8)
        scores = [draw.uniform(-3, 3) for _ in range(n)]
        edges = {(a, b): draw.uniform(0, 2) for a in range(n) for b in range(a + 1, n) if draw.random() < 0.6}
        cost = lambda x: sum(abs(s) for s, on in zip(scores, x) if on != (s > 0)) + sum(w for (a, b), w in edges.items() if x[a] != x[b])
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(main_text.minimum_cut(scores, edges)) - best) < 1e-6
