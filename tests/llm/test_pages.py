"""Whole articles on common page layouts, and scores against a plain count.  All page texts are made up."""

import random
import time

import pytest

from tidelake.llm import html

LONG = "This is a sentence of the article, with some words in it. " * 4
BODY = f"<p>{LONG}</p>" * 5
NAV = "<nav><a href=/>Home</a></nav>"
TEXTS = [LONG.strip()] * 5


@pytest.mark.parametrize(
    "page, before, after",
    [
        (f"{NAV}<h1>Title</h1><div><div class=body>{BODY}</div></div>", ["Title"], []),
        (f"<main><header><h1>Title</h1></header><div>{BODY}</div></main>", ["Title"], []),
        (f"<div><section><h2>A</h2>{BODY}</section><section><h2>B</h2><p>Short.</p></section></div>", ["A"], ["B", "Short."]),
        (f"<div><div>{BODY}</div><ul><li>one<li>two</ul><blockquote>Said so.</blockquote></div>", [], ["one", "two", "Said so."]),
        (f"<div><div class=row><div>{BODY}</div></div><div class=row><div><p>The end.</p></div></div></div>", [], ["The end."]),
        (f"<div><h1>Title</h1><div>{BODY}</div></div><article><p>Another story.</p></article>", ["Title"], []),
        (f"<div>{BODY}</div><div class=related><p>Read this, too.</p></div><footer>(c)</footer>", [], []),
        (f"<div>{BODY}</div><div><a href=/1>Next story</a> <a href=/2>And one more</a></div>", [], []),
    ],
)
def test_the_whole_article_and_nothing_else(page, before, after):
    assert html.main_text(f"<body>{page}</body>") == "\n\n".join([*before, *TEXTS, *after])


def plain_points(node, found):
    """Each block's points, halved for every element between its container and ``node``."""
    total = 0.0
    for holder, text in found:
        at = holder if holder.tag in ("div", "section", "article", "main", "td", "html") else holder.parent
        share = 1.0
        while at is not None and at is not node:
            at, share = at.parent, share / 2
        total += share * (1 + text.count(",") + min(len(text) / 100, 30)) if at is node else 0
    return total


def plain_links(node, linked=False):
    return sum(
        (len(c) if linked else 0) if isinstance(c, str) else plain_links(c, linked or c.tag == "a")
        for c in node.children
        if isinstance(c, str) or not c.out
    )


def test_scores_match_a_plain_count():
    rng = random.Random(9)
    for _ in range(200):
        page = "".join(rng.choice(["<div>", "</div>", "<p>", "<section>", "</section>", "<a href=x>", "</a>", "some, words ", "<li>", "<b>"]) for _ in range(60))
        root = html.parse(page)
        found = list(html.blocks(root))
        for node in html.score(root, found):
            assert node.points == pytest.approx(plain_points(node, found))
            assert node.links == plain_links(node, node.tag == "a")


def test_deep_pages_take_time_in_proportion():
    seconds = []
    for depth in (5_000, 20_000):
        start = time.process_time()
        assert html.main_text("<div>" * depth + BODY + "<div>a, b</div></span>" * depth).startswith(LONG.strip())
        seconds.append(time.process_time() - start)
    assert seconds[1] < 10 * seconds[0] + 0.5  # 16 times if each element went through all around it


def test_repeated_pages(spark):
    rows = [(1, "u", f"<body>{BODY}</body>")] * 3
    got = html.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["\n\n".join(TEXTS)] * 3
