"""The article of made-up pages, without what stands around it."""

from __future__ import annotations

import pytest

from tallyhouse.llm.main_text import extract_main_text, main_text, page_texts

LONG = "A sentence that says something at length, and then goes on for a little while. " * 3


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{x:y}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (None, []),
        ("", []),
        ("plain text", ["plain text"]),
        (page("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>One &amp; two&nbsp;&eacute;</p><p>To.</p></article>"), ["Title", "One & two é", "To."]),
        (page("<article><p><b>Never closed<br>more<p>Next</article><footer>&copy; x</footer>"), ["Never closed more", "Next"]),
        (page('<div class="ad">Buy</div><main><p>In<i>si</i>de\n\t text</p></main><aside>Side</aside>'), ["Inside text"]),
        (page(f'<div id="menu"><a>1</a><a>2</a></div><div><h1>H</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>'
              '<div><a>x</a> <a>y</a></div>'), ["H", LONG.strip(), "Short.", LONG.strip()]),
        (page(f"<article><p>{LONG}</p><section class='comments'><p>{LONG} me too</p></section></article>"), [LONG.strip()]),
        (page('<form><input><article><p>Kept</p><form>Mail: <input><button>Go</button></form></article></form>'), ["Kept"]),
        (page('<article><script>var t="</p>";</script><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>'), ["a", "b", "c", "d"]),
        (page("<nav>only a menu</nav>"), []),
        ("<article>cut off <b", ["cut off"]),
    ],
)
def test_main_text(html, want):
    assert main_text(html) == "\n\n".join(want)


@pytest.mark.parametrize(
    ("html", "want"),
    [
        ('<article class="post tag-social-media no-sidebar"><p>Kept</p></article>', ["Kept"]),
        ('<article class="post promo"><p>Kept</p></article>', ["Kept"]),
        ('<div class="has-sidebar"><article><p>Kept</p></article></div>', ["Kept"]),
        ('<div class="sidebar"><article><p>Kept</p></article></div>', ["Kept"]),
        (f'<article><h2 id="search">Search</h2><section id="sharing-data"><p>{LONG}</p></section></article>', ["Search", LONG.strip()]),
        (f'<article><p>Lead</p><div class="widget"><p>{LONG}</p></div></article>', ["Lead", LONG.strip()]),
        ('<article><p>Kept <span class="share">Share</span> whole <span class="ad">Buy</p></article>', ["Kept whole"]),
        (f'<article><p>{LONG}</p><div class="share-buttons">Send</div><p class="related-posts">More</p></article>', [LONG.strip()]),
        (f'<article><p>Short</p><article class="comment"><p>{LONG}</p></article></article>', ["Short"]),
        (f'<article><p>Short</p></article><div id="comments"><article class="comment-body"><p>{LONG}</p></article></div>', ["Short"]),
        (f'<div><p>{LONG}</p></div><div id="comments"><article><p>{LONG * 2}</p></article></div>', [LONG.strip()]),
    ],
)
def test_names_do_not_rule_out_the_article(html, want):
    assert main_text(page(html)) == "\n\n".join(want)


@pytest.mark.parametrize(
    ("html", "want"),
    [
        (f"<div id=content><h2>Title</h2><div>Lead</div><div><p>{LONG * 4}</p></div></div>", ["Title", "Lead", (LONG * 4).strip()]),
        (f"<header><h1>Site</h1></header><div><div><h2>Title</h2></div><div><p>{LONG}</p></div></div>", ["Title", LONG.strip()]),
        (f"<div><div>{LONG}</div><div><div>{LONG * 5}</div><div>{LONG}</div></div></div>", [LONG.strip(), (LONG * 5).strip(), LONG.strip()]),
        (f"<h1>Title</h1><div><p>{LONG}</p></div>", ["Title", LONG.strip()]),
        (f"<div><h3>Archive</h3><a href=/>May</a></div><div><h2>Title</h2><p>{LONG}</p></div>", ["Title", LONG.strip()]),
    ],
)
def test_pages_without_an_article(html, want):
    assert main_text(page(html)) == "\n\n".join(want)


def test_very_long_and_deep_pages():
    assert len(main_text(page("<article>" + f"<p>{LONG}</p>" * 5000 + "</article>")).split("\n\n")) == 5000
    assert main_text("<div>" * 20_000 + "deep") == "deep"


def test_tables(spark, small):
    pages = spark.createDataFrame([(1, "<p>Hi", "old", -1), (1, "<p>Hi", "old", -1), (2, None, None, None)], "k int, html string, text string, n_chars int")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, "Hi", 2), (1, "Hi", 2), (2, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
    stored = page_texts(spark, small)
    assert stored.columns == ["page_id", "url", "text", "n_chars"]
    assert stored.count() == spark.read.parquet(f"{small}/pages.parquet").count()
