"""Articles wrapped into pages of several layouts must come out as they went in. Pages and texts are made up."""

from __future__ import annotations

import random
import time
from html import escape

from portrecon.llm.html import article_text, extract_articles

HEAD = '<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style><script>var t="</p><div>";</script></head>'
LINKS = "".join(f'<li><a href="/{i}">Section {i} of the site</a></li>' for i in range(30))
COMMENTS = "".join(f"<p>Reader {i} wrote a rather long remark about all of this.</p>" for i in range(20))


def _semantic(paragraphs: list[str]) -> str:
    return (f"{HEAD}<body class='has-sidebar'><header>Site</header><nav><ul>{LINKS}</ul></nav><!-- <article>no</article> --><main><article>"
            f"<h1>{paragraphs[0]}</h1>{''.join(f'<p><b>{p}<br>' for p in paragraphs[1:])}</article></main>"
            f"<aside>More</aside><section id=comments><article class=comment>{COMMENTS}</article></section><footer>&copy; Us</footer></body></html>")


def _by_class(paragraphs: list[str]) -> str:
    return (f"{HEAD}<body><div class=top><ul>{LINKS}</ul></div><div class='cookieNotice'>We use cookies</div><div id='post-{len(paragraphs)}' "
            f"class='col'><h2>{paragraphs[0]}</h2><div class='txt'>{''.join(f'<P>{p}</P><div class=AD-box>Buy!</div>' for p in paragraphs[1:])}</div>"
            f"</div><form>Name <input name=q></form><div class='comment-list'>{COMMENTS}</div>")


def _plain(paragraphs: list[str]) -> str:
    notes = "<div class=wide>All prices in dollars, as of today, without any warranty whatever.</div>"
    return f"{HEAD}<body>{notes}<div class=x1><p>{'<p>'.join(paragraphs)}</div>{notes}"


def _article(rng: random.Random, n: int) -> list[str]:
    word = lambda: rng.choice(["rain", "sun & moon", "a<b", "naïve", "\U0001f600", "tea\n\t time", "&amp;", "100 %"])
    return [" ".join(word() for _ in range(rng.randrange(2, 30))) for _ in range(n)]


def test_articles_come_out_as_they_went_in(spark):
    rng, rows, want = random.Random(3), [], {}
    for layout, host in ((_semantic, "https://News.example.com:80/a"), (_by_class, "http://blog.example.org"), (_plain, "//x@plain.example.net?q")):
        for i in range(25):
            paragraphs = _article(rng, rng.randrange(2, 9))
            if layout is _plain and i % 5 == 0:
                paragraphs = ["short"]  # shorter than the notices: only the host's other pages tell what it is
            page = layout([escape(p) for p in paragraphs])
            rows.append((len(rows), host + f"/{i}", page, "x", "y"))
            want[len(want)] = " ".join(" ".join(paragraphs).split())
    rows += [(900, None, None, "x", "y"), (901, "no host", "", "x", "y"), (902, None, "just text", "x", "y"), (903, "http://e.example.com", "<p></p>", None, None)]
    want |= {900: "", 901: "", 902: "just text", 903: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string").repartition(5)
    got = extract_articles(pages)
    assert got.columns == ["page_id", "url", "html", "host", "text"]
    assert {r.page_id: r.text for r in got.collect()} == want
    assert extract_articles(pages.limit(0)).count() == 0


def test_long_and_broken_pages_take_linear_time():
    start = time.monotonic()
    assert len(article_text("<div>" * 50_000 + "x" + "</i>" * 50_000, None)) == 1
    assert article_text('<a title="' * 50_000, None) == ""
    assert article_text("<!--" * 100_000, None) == ""
    assert len(article_text("<p>word " * 300_000, None)) == 5 * 300_000 - 1
    assert article_text("<b>bold <i>both</b> <script>x" + "<script>" * 50_000, None) == "bold both"
    assert time.monotonic() - start < 60
