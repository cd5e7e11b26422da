"""Tests for main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.html_text import extract_main_text
from blotter.llm.kernels.density import extract_main_content
from tests.llm.samples import COLLIDING_COLUMNS, generate_words, with_colliding_columns
from tests.support import assert_rows_equal

ONE, TWO, THREE, NOISE = (" ".join(generate_words(seed, 60)) for seed in range(4))
BODY_HTML = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_words(9, 12)
)
ARTICLE_TEXT = f"Title\n\n{ONE}\n\n{TWO}\n\n{THREE}"
HTML_FUZZ_TOKENS = "< > / p a div li td href=x <p> </p> <b> </b> <!-- ' = &# 9".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{NOISE}</header><nav><ul>{LINKS_HTML}</ul></nav>
        <main><article><header><h1>Title</h1></header>{BODY_HTML}<footer>Filed</footer></article>
        <section><p>{NOISE}</p></section></main>
        <aside>{NOISE * 9}</aside><footer>{NOISE}</footer>""",
    "no hints at all": f"""<div><ul>{LINKS_HTML}</ul></div><div>We use biscuits.</div>
        <div><div><h1>Title</h1>{BODY_HTML}</div><div>See also<ul>{LINKS_HTML}</ul></div></div>
        <div>All ours. <a href=/>Imprint</a></div>""",
    "layout table": f"<table><tr><td><ul>{LINKS_HTML}</ul><td><h1>Title</h1>{BODY_HTML}<tr><td>Bye</table>",
    "long comments": f"""<div class="post"><h1>Title</h1>{BODY_HTML}</div>
        <div id="userComments">{f"<article><p>{NOISE * 3}</p></article>" * 9}</div>""",
    "clutter inside": f"""<div><h1>Title</h1><p>{ONE}</p><div class="ad-slot">{NOISE}</div>
        <p>{TWO}<script>"<p>x"</script><style>p{{}}</style><!-- <p>x --></p><ul>{LINKS_HTML}</ul>
        <p hidden>x</p><p>{THREE}</p><form><label>Mail</label><input></form></div>""",
    "split by an advert": f"""<h1>Title</h1><div class=text><p>{ONE}</p><p>{TWO}</p></div>
        <div class=sponsored>{NOISE}</div><div class=text><p>{THREE}</p></div><ul>{LINKS_HTML}</ul>""",
    "wrapped": f"""<form><div class="sidebar-layout"><div class="sidebar"><ul>{LINKS_HTML}</ul></div>
        <div class="post has-comments"><h1>Title</h1>{BODY_HTML}</div></div></form>""",
    "unmarked comments": f"""<ul>{LINKS_HTML}</ul><div><h1>Title</h1>{BODY_HTML}</div><div><div>
        {f"<div><a href=/u>someone</a><p>{NOISE}</p><p>{NOISE}</p></div>" * 20}</div></div>""",
    "lead and body": f"""<ul>{LINKS_HTML}</ul><div><h1>Title</h1><div><div>{ONE}</div></div>
        <div><p>{TWO}</p><p>{THREE}</p></div></div><div>Bye</div>""",
    "unclosed menu": f"<nav><ul>{LINKS_HTML}<article><h1>Title</h1>{BODY_HTML}</article>",
    "unclosed and upper case": f"<DIV title='a>b'><H1>Title<P><B>{ONE}<BR><P>{TWO}<P>{THREE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_main_content(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE_TEXT
    )


def test_preserves_inline_text_and_collapses_whitespace():
    page = """<article><h2 id="social-life">A &amp; B</h2>
        <p> un<i>believ</i>able\n <a href=x>link</a>
        a<br>b &lt;p&gt; 1 < 2 &#x1F6B2;</p><ul><li>x<li>y</ul>
        <p></p>loose<p><a href=y>source</a></p>
        <pre><span class="comment"># code</span></pre></article>"""
    assert extract_main_content(page).split("\n\n") == (
        [
            "A & B",
            "unbelievable link a b <p> 1 < 2 🚲",
            "x",
            "y",
            "loose",
            "source",
            "# code",
        ]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FUZZ_TOKENS)))
def test_handles_malformed_html(tokens):
    for separator in ("", " "):
        assert "\n\n\n" not in extract_main_content(separator.join(tokens))


def test_returns_non_null_text_for_every_row(frame):
    expected_texts = {
        None: "",
        "": "",
        f"<nav>{LINKS_HTML}</nav><div class=ad>{NOISE}</div>": "",
        "bare text": "bare text",
        "&#" + "9" * 5000: "�",
        "<div>" * 20_000 + ONE: ONE,
        f"<p>{ONE}" * 10_000: "\n\n".join([ONE] * 10_000),
    }
    rows = [(None, html, "old") for html in [*expected_texts, "bare text"]]
    pages_df = with_colliding_columns(
        frame(rows, "page_id long, html string, text string")
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(None, *COLLIDING_COLUMNS, expected_texts[html]) for _, html, _ in rows],
    )
