"""Main text of pages: layouts without an article element, broken markup, odd rows."""

from sprintlens.llm.page_text import extract_pages, main_text

LONG = "A first sentence, with some length to it. Then another one; it also goes on for a while."


def test_article_among_other_parts():
    html = f"""<html><head><title>T</title><script>var a = "</p><p>no";</script></head><body>
      <header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <div class="cookie-notice">We use cookies, as everyone does. Do you agree?</div>
      <div id="content"><h1>Title</h1><p>{LONG}</p><p>Short.</p><form><label>Name</label></form>
      <ul><li>one<li>two &amp; three</ul></div>
      <div class="comments"><p>{LONG} {LONG} says a reader.</p></div><footer>&copy; me</footer></body></html>"""
    assert main_text(html) == f"Title\n{LONG}\nShort.\none\ntwo & three"


def test_title_lead_and_list_outside_the_paragraphs():
    body = f"<div class='body'>{f'<p>{LONG} {LONG} {LONG}</p>' * 3}</div>"
    inside = f"<h1>Title</h1><p class='lead'>A lead.</p>{body}<section><ul><li>one</li><li>two</li></ul></section>"
    whole = "\n".join(["Title", "A lead.", *[f"{LONG} {LONG} {LONG}"] * 3, "one", "two"])
    page = "<nav><a href='/'>Home</a></nav><div>Skip this</div>{}<footer>me</footer>"
    for article in ("<article>{}</article>", "<main><div>{}</div></main>", "<div id='content'>{}</div>", "<div>{}</div>"):
        assert main_text(page.format(article.format(inside))) == whole
    assert main_text(f"<body>{inside}</body>") == whole
    assert main_text(f"<div><a href='/'>Home</a></div><div>{inside}</div>") == whole


def test_wrappers_named_like_other_parts():
    body = f"<h1>Title</h1>{f'<p>{LONG}</p>' * 3}"
    extra = f"<div class='sidebar'>Latest, news.</div><div class='comments'>{f'<p>{LONG}</p>' * 9}</div><form>Name</form>"
    for start, end in (("<form id='aspnetForm'>", "</form>"), ("<div class='content has-sidebar'>", "</div>"),
                       ("<form><div class='login-page'>", "</div></form>"), ("<div class='with-comments'>", "</div>")):
        inner = extra.replace("<form>Name</form>", "") if "form" in start else extra
        inner = "" if "with-comments" in start else inner
        assert main_text(f"<body><nav>Home</nav>{start}{body}{inner}{end}</body>") == "\n".join(["Title", *[LONG] * 3])
    entry = f"<article><header class='entry-header'><h1>Title</h1></header><div class='entry-content'><p>{LONG}</p></div></article>"
    assert main_text(entry) == f"Title\n{LONG}"
    assert main_text(f"<div class='ad'>{LONG}</div><article><h1>Title</h1><p>Short.</p></article>") == "Title\nShort."
    assert main_text(f"<h1>Film</h1><div class='comments'>{f'<p>{LONG}</p>' * 9}</div>") == "Film"


def test_names_that_speak_of_the_subject():
    parts = [f"<p class='notice-period'>{LONG}</p>", "<p class='ad-hoc'>Short.</p>", "<section id='login-tutorial'><p>Log in.</p></section>"]
    others = "<div class='ad-slot'>Buy, now!</div><div class='text comments-list'><p>Says a reader.</p></div>"
    assert main_text(f"<article><h1>Title</h1>{''.join(parts)}{others}</article>") == f"Title\n{LONG}\nShort.\nLog in."


def test_broken_markup_and_white_space():
    html = f"<article><header><h1>Own&nbsp;title</h1></header><p><b>{LONG}<br>next\n\t line<br><p>x <i>y</i>z</article><div class=ad>Buy, now!</div"
    assert main_text(html) == f"Own title\n{LONG} next line\nx yz"


def test_pages_without_article_text():
    assert [main_text(x) for x in (None, "", "<nav>a</nav>", "<p> </p>", "plain")] == ["", "", "", "", "plain"]


def test_very_deep_and_long_pages():
    assert main_text("<div>" * 3000 + LONG) == LONG
    assert main_text(f"<article>{f'<p>{LONG}</p>' * 3000}</article>").count("\n") == 2999


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, "a"), (2, "<p>Hello, you.</p>", "b"), (2, "<p>Hello, you.</p>", "b")]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r["page"]["page_id"], r["page"]["text"], r["text"]) for r in found) == [
        (1, "a", ""), (2, "b", "Hello, you."), (2, "b", "Hello, you.")]
    assert extract_pages(spark.createDataFrame([], "page_id long, html string")).count() == 0
