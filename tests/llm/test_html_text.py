"""Test article extraction and boilerplate removal across page layouts. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import PAGE_SCHEMA, prose, add_conflicting_columns
from tests.support import frame, collect_rows
from viewguard.llm import queries
from viewguard.llm.html_text import article_text, extract_main_text
from viewguard.llm.tables import load_corpus_table

TITLE = "A title"
A, B, C, NOISE = prose("article", 4).split("\n")
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
LINKS = "".join(
    f'<li><a href="/{n}">A link to somewhere else, {n}</a>' for n in range(9)
)
COMMENTS_HTML = 12 * f"<div><b>A reader</b><p>{NOISE}</p></div>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{ARTICLE}</article></main><aside><p>{NOISE}</aside>
        <footer>{NOISE}</footer>""",
    "class names": f"""<div id=topMenu>{NOISE}</div><div class="page has-sidebar">
        <div>{ARTICLE}</div>
        <div class=side-bar><p>{NOISE}</div></div><div class=cookie_notice><p>{NOISE}</div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div><ul>{LINKS}</ul></div>
        </div><div>{NOISE}</div>""",
    "long comments": f"<div>{ARTICLE}</div><div id=comments>{COMMENTS_HTML}</div>",
    "unnamed comments": f"<div>{ARTICLE}</div><div><h3>12 thoughts</h3>{COMMENTS_HTML}</div>",
    "comments as articles": f"""<article>{ARTICLE}<section><article><p>{NOISE}</p></article>
        <article><p>{NOISE}</p></article></section></article>""",
    "unnamed sidebar": f"<div>{ARTICLE}</div><div><h3>About</h3><p>{NOISE}</p></div>",
    "furniture inside": f"""<article><header><h1>{TITLE}</h1><p>By somebody</p></header><p>{A}
        <div class=ad>{NOISE}</div>
        <p>{B}<script>"</p>"</script><style>p {{}}</style><!-- {NOISE} -->
        <ul>{LINKS}</ul><form><p>{NOISE}<input></form>
        <p hidden>{NOISE}<p>{C}<button>Like</button>""",
    "sections": f"""<div><h1>{TITLE}</h1><section><p>{A}</p><p>{B}</p></section>
        <div class=promo>{NOISE}</div><section><p>{C}</p></section></div><div>{NOISE}</div>""",
    "wrapped paragraphs": f"""<div><div><h1>{TITLE}</h1></div><div><div><p>{A}</p></div></div>
        <div><div><p>{B}</p></div></div><div><div><p>{C}</p></div></div></div><ul>{LINKS}</ul>""",
    "code sample": f"""<div><h3>Menu</h3><ul>{LINKS}</ul></div><div><h1>{TITLE}</h1>
        <div><p>{A}</p></div><div><p>{B}</p><pre><i class=comment>{C}</i></pre></div></div>""",
    "title apart": f"<div><div><h1>{TITLE}</h1></div><div class=entry>{BODY}</div></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Small print</table>",
    "line breaks": f"<ul>{LINKS}</ul><div><h1>{TITLE}</h1>{A}<br><br>{B}<br> <br/>{C}</div>",
    "all in a form": f"<form><div class=menu>{NOISE}</div><div>{ARTICLE}</div></form>",
    "unclosed": f"<title>{NOISE}</title><nav><ul>{LINKS}</nav><h1>{TITLE}<p><b>{A}<p>{B}<p>{C}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert article_text(LAYOUTS[layout]).split("\n\n") == [TITLE, A, B, C]


SHORT_ARTICLE = f"<h1>{TITLE}</h1><p>{A}</p>"
SHORT_ARTICLE_H2 = f"<h2>{TITLE}</h2><p>{A}</p>"
TEASER = f"<article><h3><a href=/other>Another story</a></h3><p>{NOISE}</p></article>"

SHORT_ARTICLE_LAYOUTS = {
    "one comment": f"""<div>{SHORT_ARTICLE}</div>
        <div><h3>Comments</h3><div><b>A reader</b><p>{3 * NOISE}</p></div></div>""",
    "comments inside": f"<div>{SHORT_ARTICLE}<h2>3 Kommentare</h2><p>{NOISE}</p><p>{NOISE}</p></div>",
    "layout class": f"""<div class=layout-sidebar><div>{SHORT_ARTICLE_H2}</div>
        <div class=sidebar>{NOISE}</div></div>""",
    "state class": f"<div class='post comments-open'>{SHORT_ARTICLE_H2}</div><footer>{NOISE}</footer>",
    "form around": f"<form><div class=menu>{NOISE}</div><div>{SHORT_ARTICLE_H2}</div></form>",
    "wrapper, comments": f"""<div class=content-sidebar-wrap><div>{SHORT_ARTICLE}</div></div>
        <div id=comments>{COMMENTS_HTML}</div>""",
    "imprint": f"<div>{SHORT_ARTICLE}</div><div><p>&copy; 2024 Somebody. {2 * NOISE}</p></div>",
    "bare imprint": f"<div>{SHORT_ARTICLE}</div><p>Copyright 2024 Somebody</p>",
    "notice first": f"<div><p>{2 * NOISE}</p><button>OK</button></div><div>{SHORT_ARTICLE}</div>",
    "unnamed form": f"<article>{SHORT_ARTICLE}<div><p>{NOISE}</p><input type=email></div></article>",
    "teasers": f"<div>{SHORT_ARTICLE}</div><div>{3 * TEASER}</div>",
    "joined names": f"""<div>{SHORT_ARTICLE}<div class=adbox>{NOISE}</div><div id=cookiebar>{NOISE}</div>
        <section id=comment-list><p>{NOISE}</section><div class=sitefooter>{NOISE}</div></div>""",
    "other languages": f"<div>{SHORT_ARTICLE}<p class=werbung>{NOISE}<p id=comentarios>{NOISE}</div>",
    "own header": f"<div><header><h1>{TITLE}</h1><p>Monday</p></header><p>{A}</p></div>",
    "other attributes": f"""<article>{SHORT_ARTICLE}<div data-ad-slot=1>{NOISE}</div>
        <div aria-label=Advertisement>{NOISE}</div><div itemprop=comment>{NOISE}</div></article>""",
    "custom tags": f"<div>{SHORT_ARTICLE}<x-ad>{NOISE}</x-ad><cookie-note><p>{NOISE}</cookie-note></div>",
    "wrapped lead": f"""<div><p>{2 * NOISE}</p></div>
        <div><div><h1>{TITLE}</h1><div><p>{A}</p></div></div></div><div>&copy; {NOISE}</div>""",
    "long sidebar": f"<div><div>{SHORT_ARTICLE}</div><div><h3>About</h3><p>{NOISE}<p>{NOISE}</div></div>",
}


@pytest.mark.parametrize("layout", SHORT_ARTICLE_LAYOUTS)
def test_extracts_single_paragraph_article_despite_longer_boilerplate(layout):
    assert article_text(SHORT_ARTICLE_LAYOUTS[layout]).split("\n\n") == [TITLE, A]


@pytest.mark.parametrize(
    ("page", "further"),
    [
        (f"<div>{SHORT_ARTICLE}<section id=side-effects><p>{B}</section></div>", [B]),
        (
            f"<div>{SHORT_ARTICLE}<h2>Comments</h2><p>{B}<h2>End</h2><p>{C}</div>",
            ["Comments", B, "End", C],
        ),
        (f"<div>{SHORT_ARTICLE}<div><input type=checkbox>{B}</div></div>", [B]),
        (
            f"<div>{SHORT_ARTICLE}</div><div><h2>More</h2><p>{B}<p>{C}</div>",
            ["More", B, C],
        ),
        (
            f"<div>{SHORT_ARTICLE}<p>Copyright 2024 Somebody</div>",
            ["Copyright 2024 Somebody"],
        ),
        (
            f"<div>{SHORT_ARTICLE}<h3>Related posts</h3><ul>{LINKS}</ul><p>{B}<p>{C}</div>",
            [B, C],
        ),
        (
            f"<p>{NOISE}<h3>Comments</h3><ul>{LINKS}</ul><article>{SHORT_ARTICLE}</article>",
            [],
        ),
        (f"<div><h1>{TITLE}</h1><h5>3 comments</h5><p>{A}</div>", []),
        (f"<sidebar-layout><div>{SHORT_ARTICLE}</div></sidebar-layout>", []),
    ],
)
def test_preserves_article_content_resembling_boilerplate(page, further):
    assert article_text(page).split("\n\n") == [TITLE, A, *further]


def test_boilerplate_only_page_returns_empty_text():
    page = f"""<form><h2>Sign up</h2><p>{NOISE}<input></form>
        <div class=sidebar-wrap><h2>About</h2><p>{NOISE}</div><footer>{NOISE}</footer>"""
    assert article_text(page) == ""


def test_decodes_entities_and_normalizes_whitespace_preserving_content():
    page = """<article><p> a&amp;b &lt;i&gt; &#x1F600;\n\t<i>un</i>broken<br>line </p>
        <p>x</p><p>x</p>
        <p><a href=/>only a link</a></p><ul><li>one<li>two</ul><pre>a\n  b</pre></article>"""
    expected = [
        "a&b <i> 😀 unbroken line",
        "x",
        "x",
        "only a link",
        "one",
        "two",
        "a b",
    ]
    assert article_text(page).split("\n\n") == expected


def test_handles_deep_nesting_and_oversized_character_references():
    assert article_text(20_000 * "<div><b>" + A + 20_000 * "</i>") == A
    assert (
        article_text(f"<![odd[ ]]><p>&#{5000 * '9'};</p>")
        == "\N{REPLACEMENT CHARACTER}"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>|\w+|.", LAYOUTS["furniture inside"] + "<&")
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_malformed_html(fragments):
    text = article_text("".join(fragments))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_text = prose("long", 4000)
    pages = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<nav>{NOISE}</nav>"),
    ]
    pages.append((4, "u", "<p>😀 " + long_text.replace("\n", "<p>")))
    result_df = extract_main_text(
        add_conflicting_columns(frame(spark, pages, PAGE_SCHEMA), "text", "n_chars")
    )
    texts = ["", "", "", "", "😀 " + long_text.replace("\n", "\n\n")]
    assert collect_rows(result_df) == [
        (*page[:2], text, len(text)) for page, text in zip(pages, texts)
    ]


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_expected_text(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = collect_rows(load_corpus_table(spark, sample_dir, "pages"))
    actual = dict(
        collect_rows(queries.page_texts(spark, sample_dir).select("page_id", "text"))
    )
    assert actual == {
        page_id: extract_expected_text(page) for page_id, _, page in pages
    }
