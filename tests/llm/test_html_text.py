import random

import pytest

from gapmart.llm.html_text import extract_pages, main_text

PROSE = "A long sentence of plain prose tells what the page is about, without a single link or tag in it."
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/x">X</a></li></ul></nav>
<div class="cookie-notice">{PROSE}</div><aside>{PROSE}</aside>
%s
<form><label>Name</label><input name="a"></form><div id="comments"><p>{PROSE}</p></div>
<script>var a = "</p><p>text";</script><footer>&copy; Site</footer></body></html>"""


def test_article_is_kept_whole():
    article = f"<article><h1>Head&amp;line</h1><p>{PROSE}<p><b>Bo</b>ld&nbsp; \n text.<br>Short.</p><div class='ad'>Buy</div></article>"
    assert main_text(PAGE % article) == f"Head&line {PROSE} Bold text. Short."


def test_page_without_an_article_element():
    body = f"<div><h2>Heading of it</h2><p>{PROSE}</p><p>Short.</p><p>{PROSE}</p></div>"
    assert main_text(PAGE % body) == f"Heading of it {PROSE} Short. {PROSE}"


def test_one_long_paragraph_does_not_hide_the_others():
    texts = ["Title", "long " * 400, *[f"{PROSE} {i}" for i in range(20)], "End."]
    story = "".join(f"<p>{t}</p>" for t in texts)
    links = "<div><a href='/'>Home</a> <a href='/x'>X</a></div>"
    whole = " ".join(" ".join(texts).split())
    assert main_text(f"<body>{links}<div>{story}</div>{links}</body>") == whole
    # Sections of their own, the last without a long line.
    parts = "".join(f"<div><p>{t}</p></div>" for t in texts)
    assert main_text(f"<body>{links}<div>{parts}</div>{links}</body>") == whole


def test_unclosed_notice_ends_with_the_next_block():
    body = f"<div class='page has-sidebar'><p class='notice'>Notice<br>of a kind<p>{PROSE}<ul><li class='ad'>Buy<li>Point</ul></div>"
    assert main_text(f"<body>{body}</body>") == f"{PROSE} Point"


ARTICLE = f"<article><h1>Heading</h1><p>{PROSE}</p><p>{PROSE}</p></article>"
MENU = "<nav><a href='/'>Home</a></nav>"


@pytest.mark.parametrize("page", [
    f"<form id='aspnetForm'>{MENU}{ARTICLE}<footer>Site</footer></form>",
    f"<div class='no-sidebar search'>{MENU}{ARTICLE}</div>",
    f"{MENU}<aside><p>Elsewhere</p>{ARTICLE}<footer>Site</footer>",
    f"{ARTICLE}<article><p><a href='/x'>{PROSE} And more of it, {PROSE}</a></p></article>",
    f"{ARTICLE}<section id='comments'><article><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></article></section>"])
def test_surroundings_do_not_hide_the_article(page):
    assert main_text(f"<body>{page}</body>") == f"Heading {PROSE} {PROSE}"


def test_a_short_article_wins_over_a_teaser():
    assert main_text(f"<article><h1>News</h1><p>Open today.</p></article><article><a href='/x'>Next story here</a></article>") == "News Open today."


def test_prose_with_the_name_of_something_else_stays():
    parts = f"<p class='social'>{PROSE}</p><div class='related-work'><h2>Related work</h2><p>{PROSE}</p></div><div class='share'><a>Mail</a> <a>Post</a></div>"
    assert main_text(f"<article><h1>Heading</h1><p>{PROSE}</p>{parts}</article>") == f"Heading {PROSE} {PROSE} Related work {PROSE}"


def test_generated_pages():
    rnd = random.Random(3)
    sides = [MENU, f"<aside>{PROSE}</aside>", "<div class='ad'>Buy now</div>", f"<div class='cookie-notice'>{PROSE}</div>", "<footer>Site</footer>",
             "<form><label>Name</label><input></form>", "<div class='share'><a>Mail</a> <a>Post</a></div>", "<script>var a = '<p>'</script>"]
    for _ in range(200):
        texts = [f"Heading {rnd.random()}", *[f"{PROSE} {i}" if rnd.random() < 0.8 else "Short." for i in range(rnd.randint(4, 12))]]
        story = "".join(f"<p>{t}</p>" + (rnd.choice(sides[2:3] + sides[6:]) if rnd.random() < 0.2 else "") for t in texts[1:])
        wrap = rnd.choice(["<article>%s</article>", "<main>%s</main>", "<div>%s</div>", "<form id='page'><article>%s</article></form>"])
        around = [" ".join(rnd.sample(sides, rnd.randint(0, 3))) for _ in range(2)]
        assert main_text(f"<body>{around[0]}{wrap % f'<h1>{texts[0]}</h1>{story}'}{around[1]}</body>") == " ".join(texts)


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "no markup at all"), (4, "u", "<p>unclosed <b>text"), (4, "u", "<p>unclosed <b>text"),
            (5, "u", "<article>" + "<p>word</p>" * 30_000), (6, "u", "<<>&#xD800;</div></p>"), (None, "u", "<nav>x</nav>")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[1] == texts[2] == texts[None] == ""
    assert texts[3] == "no markup at all" and texts[4] == "unclosed text" and texts[5] == " ".join(["word"] * 30_000)
