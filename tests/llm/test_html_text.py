"""Main text of made-up pages."""

from cellar.llm.html_text import extract_pages, main_text

ARTICLE = """<article><header><h1>On &eacute;clairs &amp; tea</h1></header>
<p>A first   paragraph with <b>bold</b> and <a href="/x">linked</a>
words, long enough to be read.<p>Short one.<p>Caf&#233; &lt;b&gt; 5&nbsp;pm<br>today</article>"""
TEXT = "On éclairs & tea\nA first paragraph with bold and linked words, long enough to be read.\nShort one.\nCafé <b> 5 pm today"


def test_article_without_the_rest_of_the_page():
    page = f"""<!DOCTYPE html><html class="comments"><head><title>T</title><style>p {{}}</style><script>"</p>"</script></head>
    <body><header><h2>Site</h2></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use
    cookies, as most pages of the world do, and tell you so at length.</div><div id="sidebar"><p>Other things</div>{ARTICLE}
    <form><label>Mail</label><input name=a></form><aside>See also</aside><section class="comments"><p>Reader: what a long
    and thoughtful comment this is, with many words.</section><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == TEXT


def test_frames_around_the_article_do_not_hide_it():
    menu = "<nav><a href=/>Home</a></nav>"
    for page in (f"<html><head><title>T</title><meta charset=utf-8><body>{menu}{ARTICLE}</body></html>",
                 f"<head><title>T</title>{menu}{ARTICLE}",
                 f"<body><form id=aspnetForm><input type=hidden>{menu}<div>{ARTICLE}</div></form></body>",
                 f'<body>{menu}<div class="elementor-widget">{ARTICLE}</div><div class="elementor-widget"></div>',
                 f'<div class="with-sidebar">{ARTICLE}<div class="comments">{"So true. " * 99}</div></div>'):
        assert main_text(page) == TEXT


def test_a_frame_named_after_its_sidebar_keeps_it_out():
    for frame in ("layout-with-sidebar", "wide has-sidebar"):
        page = f'<body><div class="{frame}"><div>{ARTICLE}</div><div class="sidebar"><p>Most read: other things</p></div></div>'
        assert main_text(page) == TEXT


def test_an_article_in_several_sections_stays_whole():
    prose = "".join(f"<p>{'Sentence after sentence of running text. ' * 8}</p>" for _ in range(8))
    items = "".join(f"<li><b>{k}</b> <i>g</i> <a href=/{k}>salt</a></li>" for k in range(30))
    for wrap in ("{}", "<div>{}</div>"):
        sections = wrap.format(f"<section>{prose}</section><section><h2>Ingredients</h2><ul>{items}</ul></section>")
        found = main_text(f"<body><nav><a href=/>Home</a></nav><main>{sections}</main></body>")
        assert found.startswith("Sentence") and "Ingredients" in found and found.endswith("29 g salt") and "Home" not in found


def test_lists_of_links_are_not_dense():
    links = "".join(f'<li><a href="/{k}">item {k}</a></li>' for k in range(40))
    prose = "".join(f"<p>{'Sentence after sentence of running text. ' * 8}</p>" for _ in range(12))
    page = f"<body><div><ul>{links}</ul></div><div><h1>Title</h1>{prose}</div><div><ul>{links}</ul></div></body>"
    found = main_text(page)
    assert found.startswith("Title\nSentence") and "item" not in found and found.count("\n") == 12


def test_tables_stay_with_their_article():
    prose = f"<p>{'Sentence after sentence of running text. ' * 8}</p>" * 6
    table = "<table>" + "".join(f"<tr><td>{k}</td><td>{k * k}</td></tr>" for k in range(60)) + "</table>"
    cells = [str(n) for k in range(60) for n in (k, k * k)]
    for page in (f"<body><article><div>{prose}</div><div>{table}</div>{prose}</article></body>",
                 f"<body><div>{prose}{table}{prose}</div></body>", f"<h1>Squares</h1>{prose}{table}{prose}"):
        assert [line for line in main_text(page).split("\n") if line.isdigit()] == cells


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain text &am"), (4, "<p>unclosed <b>tags<div>and more"), (5, "<script>only"),
             (6, "</div></p>stray"), (7, "<p>" + "long " * 50_000), (7, "<a <b <c")]
    rows = extract_pages(spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "page_id", "html", "'mine' as tags", "0 as n_chars")).collect()
    found = {(r["page_id"], r["text"][:24]) for r in rows}
    assert {(1, ""), (2, ""), (3, "plain text &am"), (4, "unclosed tags\nand more"), (5, ""), (6, "stray")} <= found
    assert len(rows) == 8 and all(r["n_chars"] == len(r["text"]) and r["tags"] == "mine" for r in rows)
