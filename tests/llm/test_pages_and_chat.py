"""Main text of made-up pages, and the round trip of made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from rangekit.llm import html_text
from rangekit.llm.chat import prefix_examples, read_back
from rangekit.llm.html_text import extract_main_text, main_text

PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><a href=1>Home</a><a href=2>News</a></nav>
<article><h1>A title</h1><p>First &amp; long   paragraph of the <b>article</b>, with enough words in it to count as text.</p>
<p>Short.</p><p>Another long paragraph of the article, with enough words in it to count as text too.</p></article>
<div class="comments"><p>Nice article, I read it twice and then once more.</p></div><footer>Imprint</footer></body></html>"""


def test_main_text_is_the_article():
    assert main_text(PAGE).split("\n") == [
        "A title", "First & long paragraph of the article, with enough words in it to count as text.", "Short.",
        "Another long paragraph of the article, with enough words in it to count as text too."]


def test_an_article_split_over_unequal_sections_is_whole():
    paragraph = "A paragraph of the article, with enough words in it to count as text, and then some more."
    sections = [[f"{i} {paragraph}" for i in range(9)], [f"{i} {paragraph}" for i in range(9, 12)]]
    body = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in s)}</section>" for s in sections)
    for page in (f"<body><nav>Home</nav><div>{body}</div></body>", f"<body>{body.replace('section', 'article')}</body>", f"<body>{body.replace('section', 'main')}</body>"):
        assert main_text(page).split("\n") == sum(sections, [])
    assert main_text(f"<article><h1>A title</h1><div>{body}</div></article>").split("\n") == ["A title", *sum(sections, [])]


def test_parts_of_an_article_may_be_called_like_menus():
    prose = "A paragraph of the article, with enough words in it to count as text, and then some more."
    names = ["related-work", "search-algorithms", "social-history", "share-price", "notice"]
    for tag in ("section", "div"):
        parts = "".join(f'<{tag} id="{n}"><h2 id="{n}-search">{n}</h2><p>{prose}</p></{tag}>' for n in names)
        links = "".join(f'<li><a href="/{i}">Another article, number {i}</a></li>' for i in range(5))
        others = f'<div class="related-posts"><ul>{links}</ul></div><div class="share">On <b>A</b> <b>B</b></div><div class="comments"><p>{prose}</p></div>'
        assert main_text(f"<article><p>{prose}</p>{parts}{others}<p>The end.</p></article>").split("\n") == [prose, *(x for n in names for x in (n, prose)), "The end."]
    assert main_text(f'<body><p>{prose}</p><section id="related-work"><p>{prose}</p></section></body>').split("\n") == [prose] * 2


LINKS = '<a href="/1">Home</a><a href="/2">News</a>'
LAYOUTS = {
    "one form around the page": '<form id="aspnetForm"><nav>{links}</nav>{article}<footer>{other}</footer></form>',
    "a layout with a sidebar": '<div class="layout has-sidebar">{article}<div class="sidebar"><p>{other}</p></div></div>',
    "a closed menu": '<div class="page menu-closed"><nav>{links}</nav>{article}</div>',
    "a menu that never ends": "<nav><ul><li>{links}</ul>{article}<footer>{other}</footer>",
    "an id from a heading": '<nav>{links}</nav><div id="social-history">{article}</div><aside><p>{other}</p></aside>',
    "comments longer than the article": '<div class="content with-sidebar">{article}<ol class="comments">{comments}</ol></div>',
    "a cookie notice": '<header>{links}</header><div>{article}</div><div class="cookie-notice"><p>{other}</p><p>{other}</p></div>',
}


@pytest.mark.parametrize("tag", ["article", "main", "div", "section"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_an_article_is_found_in_every_layout(layout, tag):
    """Made-up pages around known articles, with and without an element that says where the article is."""
    draw = random.Random(layout)
    for _ in range(20):
        paragraphs = [" ".join(draw.choices(["word", "article", "longer", "Étude", "of", "the"], k=draw.randrange(12, 60))) for _ in range(draw.randrange(3, 9))]
        other = "Another text that is not part of it, in a few more words than a menu has."
        comments = f"<li><article><p>{other}</p></article></li>" * (20 if tag in ("article", "main") else 1)
        article = f"<{tag}><h1>Title</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}</{tag}>"
        page = LAYOUTS[layout].format(links=LINKS, article=article, other=other, comments=comments)
        assert main_text(f"<html><body>{page}</body></html>").split("\n") == ["Title", *paragraphs]


def test_density_decides_where_no_element_names_the_article(monkeypatch):
    prose = "A paragraph of the article, with enough words in it to count as text, and then some more."
    page = f"<body><div>{''.join(f'<span><b>{i}</b></span><br>' for i in range(12))}</div><div><h1>A</h1><h2>B</h2><h2>C</h2><h2>D</h2><p>{prose}</p><p>{prose}</p></div></body>"
    assert main_text(page) == f"A\nB\nC\nD\n{prose}\n{prose}"
    monkeypatch.setattr(html_text, "smoothed", lambda ratios: ratios * 0 + 1)
    assert main_text(page).startswith("0\n1\n")


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "plain words", "x"), (4, "plain words", "x")], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())[-2:] == [(4, "plain words")] * 2
    assert extract_main_text(pages).count() == 5
    assert extract_main_text(pages.limit(0)).count() == 0


def test_turns_and_replies_can_be_read_back(spark):
    # Made-up turns, some with control strings that a template must not take for its own.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|> <\\|end|>"), (1, 2, "user", None), (1, 3, "assistant", "fine\U0001f600"),
             (2, 0, "system", ""), (2, 1, "us|>er", "no reply"), (3, None, "assistant", "alone"), (3, None, "assistant", "alone")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = prefix_examples(frame)
    assert examples.where("loss_start is not null").count() == 4
    rows = {r.conv_id: r for r in read_back(examples).collect()}
    for conv_id in (1, 2, 3):
        own = [(role, text or "") for i, _, role, text in turns if i == conv_id]
        replies = "".join(text for role, text in own if role == "assistant")
        assert rows[conv_id].n_turns == len(own)
        assert rows[conv_id].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (rows[conv_id].loss_chars, rows[conv_id].loss_sha256) == (len(replies), sha256(replies.encode()).hexdigest())
    assert read_back(prefix_examples(frame.limit(0))).count() == 0
