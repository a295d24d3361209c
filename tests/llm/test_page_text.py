"""Main text of pages: worked layouts, broken markup, and articles that aren't marked as such."""

from __future__ import annotations

from permitflow.llm.page_text import main_text, page_text

SENTENCE = "The harbour was quiet that morning, and nobody had yet come down to the boats."


def test_only_the_article_is_left():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now, it is cheap.</div>
    <article><header><h1>Head&amp;line</h1></header><p><b>{SENTENCE}<br><p>Second\n  <i>para</i>graph &lt;3</p><ul><li>one<li>two</ul>
    <aside>Related</aside><div id="comments"><p>{SENTENCE}</p></div><form>Name</form></article>
    <footer>&copy; {SENTENCE}</footer></body></html>"""
    assert main_text(page) == f"Head&line {SENTENCE} Second paragraph <3 one two"


def test_paths_tell_text_from_furniture():
    menu = "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(9))
    body = "".join(f"<p>{SENTENCE} {i}.</p>" for i in range(5))
    page = f"<body><div><ul>{menu}</ul></div><div><div>{body}</div></div><div><span>Terms</span></div></body>"
    assert main_text(page) == " ".join(f"{SENTENCE} {i}." for i in range(5))


def test_marked_teasers_dont_outweigh_the_text():
    body = "".join(f"<p>{SENTENCE} {SENTENCE} {i}.</p>" for i in range(9))
    teasers = "".join(f"<article><h3><a href='/{i}'>Story {i}</a></h3><p>Short teaser</p></article>" for i in range(4))
    assert main_text(f"<body><div>{body}</div><div>{teasers}</div></body>") == " ".join(f"{SENTENCE} {SENTENCE} {i}." for i in range(9))


def test_lists_of_links_in_the_article_are_left_out():
    links = "".join(f"<li><a href='/{i}'>Another story of the harbour, number {i}</a></li>" for i in range(6))
    page = f"<main><h1>Title</h1><p>{SENTENCE}</p><ol><li>one</li><li>two</li><li>three</li></ol><p>{SENTENCE}</p><ul class='x'>{links}</ul></main>"
    assert main_text(page) == f"Title {SENTENCE} one two three {SENTENCE}"


def test_labels_and_forms_around_the_text_dont_remove_it():
    text = f"<p>{SENTENCE}</p><p>{SENTENCE}</p>"
    for start, end in (("<body class='no-sidebar'>", "</body>"), ("<div id='header-and-content'>", "</div>"), ("<article class='has-share-buttons'>", "</article>"), ("<form>", "</form>")):
        page = f"{start}{text}<div class='share'>Send it on.</div>{end}<div class='cookie-notice'><p>We use cookies.</p></div>"
        assert main_text(page) == f"{SENTENCE} {SENTENCE}"


def test_comments_are_left_out_however_long():
    comments = "".join(f"<div class='comment'><p>{SENTENCE} {SENTENCE} I agree, {i}.</p></div>" for i in range(12))
    for page in (
        f"<body class='comments-open'><article><p>{SENTENCE}</p></article><div id='comments'>{comments}</div></body>",
        f"<body><article><p>{SENTENCE}</p><section class='comments'>{comments}</section></article></body>",
        f"<body><div><p>{SENTENCE}</p></div>{comments}</body>",
    ):
        assert main_text(page) == SENTENCE


def test_unmarked_pages_keep_titles_code_and_short_lists():
    article = f"<p>{SENTENCE} {SENTENCE}</p><p>{SENTENCE}</p><pre>boats = 3</pre><ul><li>rope</li><li>oars</li></ul><p>{SENTENCE}</p>"
    want = f"On boats {SENTENCE} {SENTENCE} {SENTENCE} boats = 3 rope oars {SENTENCE}"
    menu = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About</a></li></ul>"
    assert main_text(f"<body><div>{menu}</div><div class='text'><h1>On boats</h1>{article}</div><div>Terms</div></body>") == want
    assert main_text(f"<body><div>{menu}</div><h1>On boats</h1><div class='text'>{article}</div><div>Terms</div></body>") == want


def test_attributes_are_read_as_browsers_do():
    rest = f"<p>{SENTENCE}</p><p>{SENTENCE}</p>"
    assert main_text(f"<article><p>One.</p><img alt=it's>{rest}</article>") == f"One. {SENTENCE} {SENTENCE}"
    assert main_text(f'<article><p class="x>{SENTENCE}</p></article>') == SENTENCE
    assert main_text(f"<article><p title='a > b' data-x = \"1>0\">{SENTENCE}</p></article>") == SENTENCE


def test_broken_and_empty_pages():
    assert main_text("") == main_text("<nav>x</nav>") == main_text("<!-- never closed <p>x</p>") == ""
    assert main_text("<article><p>cut off <a href='x") == "cut off"
    assert main_text("plain text") == "plain text"
    assert main_text("<article>a < b and c > d</article>") == "a < b and c > d"


def test_table(spark):
    rows = [(1, "<article>x</article>"), (None, None), (1, "<article>x</article>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    assert sorted((tuple(r) for r in page_text(pages).collect()), key=repr) == [(1, "x"), (1, "x"), (None, "")]
    assert page_text(pages.limit(0)).collect() == []
