"""Main text of web pages.  The pages are made up for the tests."""

import pytest

from vitrine.llm.main_text import extract_main_text, main_blocks

PROSE = "The town has a new bridge, and it is open to all of the people who live by the river."


@pytest.mark.parametrize("around", [
    '<nav><ul><li><a href="/">Home</a></li></ul></nav>', "<aside>The weather is fine and it will be so for all of the week to come.</aside>",
    f'<div class="ad">{PROSE}</div>', f'<div id="cookie-notice"><p>{PROSE}</p></div>',
    f"<form><label>{PROSE}</label><input></form>", f"<footer>&copy; {PROSE}</footer>",
    f'<section class="comments"><article class="comment"><p>{PROSE}</p></article></section>',
    f"<header><p>{PROSE}</p></header>", f"<!-- {PROSE} -->", f"<script>'<p>{PROSE}</p>'</script>",
    f"<style>p{{}}/* {PROSE} */</style>", '<ul><li><a href="x">One of the stories you may like and read</a></li></ul>'])
@pytest.mark.parametrize("article", [True, False])
def test_only_the_article_is_left(around, article):
    body = f"<h1>A bridge</h1><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p>"
    body = f"<article>{body}</article>" if article else f"<div>{body}</div>"
    for html in (f"<body>{around}{body}</body>", f"<body>{body}{around}</body>"):
        got = main_blocks(html)
        assert got[-3:] == [PROSE, "Short.", PROSE]
        assert got[:-3] in ([["A bridge"]] if article else [["A bridge"], []])


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">{}</div>', '<div class="no-sidebar">{}</div>', '<div id="search-results">{}</div>',
    '<main><div class="widget"><div>{}</div></div></main>', '<div class="banner"><div class="social">{}</div></div>'])
@pytest.mark.parametrize("tag", ['<article>', '<article class="post comments-open">', "<main>"])
def test_a_marked_wrapper_hides_no_article(wrapper, tag):
    end = "</main>" if tag == "<main>" else "</article>"
    article = f'{tag}<h1>A bridge</h1><p>{PROSE}</p><div class="ad">{PROSE}</div><p>{PROSE}</p>{end}'
    beside = f'<div class="sidebar"><p>{PROSE}</p></div><div class="comments"><article><p>{PROSE}</p></article></div>'
    assert main_blocks(wrapper.format(article + beside)) == ["A bridge", PROSE, PROSE]
    assert main_blocks(wrapper.format(beside + article)) == ["A bridge", PROSE, PROSE]


@pytest.mark.parametrize("wrapper", [
    '<form id="aspnetForm">{}</form>', '<div class="content widget">{}</div>', '<form><div class="search-page">{}</div></form>',
    '<form><article>{}</article></form>', '<div class="social"><main>{}</main></div>'])
def test_a_page_in_a_form_or_a_named_wrapper(wrapper):
    menu = '<nav><p>The menu of the town and all of its sites for you to see.</p></nav>'
    page = f'{menu}<h1>A bridge</h1><p>{PROSE}</p><div class="ad">{PROSE}</div><p>{PROSE}</p><div class="comments"><p>{PROSE}</p></div>'
    assert main_blocks(f"<body>{wrapper.format(page)}<footer>{PROSE}</footer></body>")[-2:] == [PROSE, PROSE]
    search = "<form><label>Search</label><input></form>"
    assert main_blocks(f"<body>{search}{wrapper.format(page)}</body>")[-2:] == [PROSE, PROSE]


@pytest.mark.parametrize("page", [
    "<form><label>Name</label><input><label>Password</label><input></form>", f'<div class="cookie-notice"><p>{PROSE}</p></div>',
    f'<div class="comments"><p>{PROSE}</p></div>', f'<div class="search newsletter"><p>{PROSE}</p></div>', f"<aside>{PROSE}</aside>"])
def test_pages_without_an_article(page):
    assert main_blocks(f"<body>{page}</body>") == []


@pytest.mark.parametrize("prose", [
    "В городе построили новый мост, и теперь по нему каждый день ходят все жители, которые живут у реки.",
    "W mieście zbudowano nowy most i codziennie chodzą po nim wszyscy mieszkańcy, którzy mieszkają nad rzeką.",
    "市里新建了一座桥，住在河边的居民现在每天都从桥上走过，大家都很高兴。"])
def test_pages_in_other_languages(prose):
    links = '<ul><li><a href="x">' + prose + "</a></li></ul>"
    assert main_blocks(f'{links}<div><p>{prose}</p><p>{prose}</p></div><div class="ad">{prose}</div>') == [prose] * 2
    assert main_blocks(f"<div><p>{PROSE}</p></div><hr><div>{' '.join(['bolt nut'] * 8)}</div>") == [PROSE]


def test_markup_and_white_space():
    assert main_blocks("<article><p>a&amp;b\n\t c<br>d <b>e</b>f<p title='>'>&lt;g&gt; &am</article>") == [
        "a&b c d ef", "<g> &am"]
    assert main_blocks("<article><header><h1>T</h1></header><p>x</article><p>y") == ["T", "x"]
    assert main_blocks("<nav><a>m</a><article><p>x</p></article>") == ["x"]
    assert main_blocks("no markup") == []


def test_odd_rows(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<article>é</article>", 1), (2, None, None, 1), (3, "u", "", 1), (1, "u", "<article>é</article>", 1),
         (4, "u", "<article>" + "<p>word" * 20000, None)],
        "page_id bigint, url string, html string, text int")
    rows = {(r["page_id"], r["url"]): r for r in extract_main_text(pages).collect()}
    assert rows[1, "u"]["text"] == "é" and rows[1, "u"]["n_chars"] == 1
    assert rows[2, None]["text"] == rows[3, "u"]["text"] == ""
    assert rows[4, "u"]["n_chars"] == 20000 * 6 - 2
    assert extract_main_text(pages).count() == 5
    assert extract_main_text(pages.limit(0)).count() == 0
