from cinerank.llm.html import extract_main_text, main_text

# Made-up pages.
ARTICLE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body>"
           "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='ad'>Buy now</div>"
           "<article><h1>A &amp; B</h1><p>One\n  two<br>three</p><p>Fin.</p></article>"
           "<section id=comments><article class='comment'><p>First!</p></article></section>"
           "<footer>&copy; x</footer></body></html>")


def test_keeps_the_article_only():
    assert main_text(ARTICLE) == "A & B\nOne two three\nFin."


def test_unmarked_page_uses_the_surge_of_text():
    long = "Plain words of the story go on and on. " * 4
    page = (f"<div><a href=1>Home</a> <a href=2>About</a></div><div>{long}</div><div>{long}</div>"
            "<div>The end.</div><div><a href=3>Terms of this very site</a></div>")
    assert main_text(page).split("\n") == [long.strip(), long.strip(), "The end."]


def test_body_beside_a_marked_teaser_stays():
    body = "Plain words of the story go on and on. " * 4
    page = (f"<article><p>Read this too</p></article><div>Filed under news</div><nav>Home</nav>"
            f"<div class=menu>x</div><footer>y</footer><form>z</form><div>{body}</div><div>The end.</div>")
    assert main_text(page).split("\n") == ["Read this too", body.strip(), "The end."]
    assert main_text("<article><p>Short.</p></article><div>Filed under news</div>") == "Short."


def test_long_notice_beside_an_article_goes():
    notice = "We and our partners keep data about your visit to this site. " * 8
    article = "Plain words of the story go on and on. " * 4
    page = f"<article><p>{article}</p></article><div class=legal><p>{notice}</p></div>"
    assert main_text(page) == article.strip()


def test_stray_quotes_in_tags():
    page = ("<article><p>See <a href=it's>this</a> one.</p><p title=\"5\" tall\">Its height.</p>"
            "<p title='a > b' class = \"x>y\">Don't stop.</p><p id=\"open>Last.</p></article>")
    assert main_text(page) == "See this one.\nIts height.\nDon't stop.\nLast."


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("just text") == "just text"
    assert main_text("<article><p>cut off &am") == "cut off &am"
    assert main_text("<nav><a>x</a><article>body</article>") == "body"
    assert main_text("<article>" + "<p>word</p>" * 20000 + "</article>").count("\n") == 19999


def test_rows_and_lengths(spark):
    pages = spark.createDataFrame(
        [(1, "u", ARTICLE, "z"), (1, "u", ARTICLE, "z"), (None, None, None, None)],
        "page_id long, url string, html string, text string")
    rows = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    text = "A & B\nOne two three\nFin."
    assert rows == [(1, "u", text, len(text)), (1, "u", text, len(text)), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
