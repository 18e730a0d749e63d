import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meteoseries.llm import queries
from meteoseries.llm.html_extraction import extract_main_text, rank_content_paths
from meteoseries.llm.html_outline import HtmlOutline
from tests.comparing import assert_rows_equal
from tests.llm.corpus import prose, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string, host string, text string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <nav> </nav> <svg> </svg> <a> < > & x y <br>".split()
BOILERPLATE_HTML = (
    "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
    "<aside>More</aside><form><label>Search</label></form><div id=userComments><p>First!</p></div><footer>End</footer>"
)


def test_query_extracts_article_text_from_each_page(spark, sample):
    def extract_article(html):
        inner_html = html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split())
            for part in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_sample_rows(sample, "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert_rows_equal(queries.main_texts(spark, sample).drop("path"), expected)


@pytest.mark.parametrize(
    "html, text",
    [
        (f"{BOILERPLATE_HTML}<div><p>One  two\n</p><p>Three</div>", "One two\nThree"),
        (BOILERPLATE_HTML, ""),
        (
            "<article><header><h1>Title</h1></header><div><p>Body text</p></div></article>",
            "Title\nBody text",
        ),
        (
            "<article><p>a<span class=ad>Buy</span>b<div class=share>Share</div><p>c<br>d</article>",
            "ab\nc d",
        ),
        ("<p>&lt;b&gt; &amp &#x41;&#66; 1 < 2&nbsp;x", "<b> & AB 1 < 2 x"),
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><P title='>'>yes",
            "yes",
        ),
        (
            "<form><nav>Menu</nav><main><p>Wrapped <b>in <a href=x>a</a><p>form</main></form>",
            "Wrapped in a\nform",
        ),
        (
            "<article><p>Intro<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "Intro\na\nb\nc\nd",
        ),
        (
            "<article><p>Story<ul><li><a href=1>x</a><li><a href=2>y</a><li><a href=3>z</a></ul></article>",
            "Story",
        ),
        ("<p>Shown<p hidden>Not<p style='display: none'>Not", "Shown"),
        ("<article><p>Before <button>Click</article>", "Before"),
        ("plain text", "plain text"),
        (
            "<div class='site has-sidebar'><div><h2>Title</h2><p>Text</div><div class=sidebar>More</div>",
            "Title\nText",
        ),
        (
            "<article class='post category-social tag-cookies'><p>Bake them</article>",
            "Bake them",
        ),
        ("<article><p>Text<div class='tag-list widget'>Tags</div></article>", "Text"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert HtmlOutline(html).main_text()[0] == text


@pytest.mark.parametrize(
    "layout",
    [
        "<div>Welcome</div><div>{title}{body}</div><div>All rights reserved</div>",
        "<table><tr><td>Weather: fine<td>{title}{body}<td>About us<tr><td>All rights reserved</table>",
        "<div class=row><div class=col-8>{title}{body}</div><div class=col-4><p>About us</div></div>",
        "<div class=post><header>{title}</header><div class=text>{body}</div></div>",
        "<div id=content><div class=entry-header>{title}</div><div class=entry-content>{body}</div></div>",
        "<div id=page><header><h1>Site</h1></header><div class=text><h2>Title</h2>{body}</div><div>About us</div>",
        "<div class=content-sidebar><main>{title}{body}</main></div><div id=comments>{body}{body}</div>",
        "<article>{title}{body}<div><h3>See also</h3>{link}{link}{link}</div></article>",
        "<article>{title}{body}<section id=discussion>{body}</section><p class=copyright>Ours</article>",
    ],
)
def test_extracts_same_article_from_common_layouts(layout):
    paragraphs = [prose(30, 1), "Short.", prose(20, 2)]
    link = "<p><a href=/other>The title of another story</a>"
    html = layout.format(
        title="<h1>Title</h1>",
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        link=link,
    )
    assert HtmlOutline(html).main_text()[0].split("\n") == ["Title", *paragraphs]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=part><h1>Title</h1><p>{0}</div><div class=ad>Buy</div><div class=part><p>{1}</div>",
        "<div id=part-1><h1>Title</h1><p>{0}</div><div id=part-2><p>{1}</div>",
        "<section><h1>Title</h1><p>{0}</section><section><p>{1}</section>",
        "<main><div><h1>Title</h1><p>{0}</div><div><p>{1}</div></main>",
        "<div class=story><div><h1>Title</h1><p>{0}</div><div><p>{1}</div></div>",
        "<div><h1>Title</h1></div><div>{0}</div><div>{1}</div>",
    ],
)
def test_extracts_full_article_split_across_containers(layout):
    paragraphs = [prose(40, 1), "The end."]
    assert HtmlOutline(layout.format(*paragraphs)).main_text()[0].split("\n") == [
        "Title",
        *paragraphs,
    ]


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a ", "<!--", "<b>", "</i>", "<p x='", "9", "<script>", "<i class=ad>"],
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert (
        HtmlOutline("<p>kept</p>&#" + piece * 20_000).main_text()[0].startswith("kept")
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_whitespace_normalised_blocks(fragments):
    text = HtmlOutline(" ".join(fragments)).main_text()[0]
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_host_content_path_takes_precedence_over_longer_comment_section(spark):
    def build_page(page_id, story_words, comment_words):
        return f"<div class='story s{page_id}'><p>{prose(story_words, page_id)}</div><div class=talk><p>{prose(comment_words, 0)}</div>"

    rows = [
        (page_id, f"https://News.example/{page_id}", build_page(page_id, 50, 10))
        for page_id in range(1, 5)
    ]
    rows += [
        (5, "http://me@news.example:80/5", build_page(5, 10, 90)),
        (6, "https://alone.example", build_page(6, 10, 90)),
    ]
    rows += [
        (7, None, build_page(7, 10, 90)),
        (8, "//news.example", "<p>Other template"),
        (None, "?", None),
        rows[0],
    ]
    pages_df = spark.createDataFrame(
        [(*row, "mine", "mine") for row in rows], PAGES_SCHEMA
    )
    assert_rows_equal(
        rank_content_paths(pages_df).drop("path_id"),
        [("news.example", 1, "body/div.s.story", 5)],
    )
    expected = [(page_id, prose(50, page_id)) for page_id in (1, 1, 2, 3, 4)]
    expected += [
        (5, prose(10, 5)),
        (6, prose(90, 0)),
        (7, prose(90, 0)),
        (8, "Other template"),
        (None, ""),
    ]
    assert_rows_equal(extract_main_text(pages_df).select("page_id", "text"), expected)


@pytest.mark.parametrize(
    "common", [["story", "recipe", "review", "essay"] * 3, ["story"] * 50]
)
def test_prefers_fifth_ranked_or_rare_template_over_empty_container(spark, common):
    layouts = [f"<div class={name}>" for name in common] + [
        "<div class=story></div><div class=video>"
    ] * 2
    rows = [
        (i, "//news.example", f"{layout}<p>{prose(20, i)}", None, None)
        for i, layout in enumerate(layouts)
    ]
    actual_df = extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(actual_df, [(i, prose(20, i)) for i in range(len(layouts))])


def test_pages_with_different_topics_share_content_path():
    pages = (
        f"<article class='post post-{post_id} tag-{topic}'><p>Text"
        for post_id, topic in enumerate(["sun", "rain"])
    )
    assert len({HtmlOutline(html).best_path() for html in pages}) == 1


def test_empty_container_falls_back_only_to_other_ranked_paths():
    story_path_id, video_path_id = (
        HtmlOutline(f"<div class={name}>Text</div>").best_path()[0]
        for name in ("story", "video")
    )
    page = HtmlOutline(
        "<div class=story><div class=ad>Buy</div></div><div class=video>Caption</div>"
    )
    assert page.main_text([story_path_id, video_path_id]) == (
        "Caption",
        "body/div.video",
    )
    assert page.main_text([story_path_id]) == ("", "body/div.story")


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []
