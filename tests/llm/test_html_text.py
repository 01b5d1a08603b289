import pytest

from tallyspark.llm.html_text import blocks_of, main_text, train_block_tree


@pytest.fixture(scope="module")
def extract(spark):
    tree = train_block_tree(spark)

    def run(*pages):
        rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i long, html string")
        found = rows.select("i", main_text(rows.html, tree).alias("text")).orderBy("i")
        return [r.text for r in found.collect()]

    return run


def test_articles_lose_what_surrounds_them(extract):
    page = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var a="</p><p>no";</script></head>
    <body><header><h2>The site</h2></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two</a></li></ul></nav>
    <!-- <p>hidden</p> --><div class="cookie-notice">We use cookies on this site to make it work well for you.</div>
    <article><h1>A&nbsp;title</h1><p>First  <b>para</b>graph &lt;1&gt; &amp;amp;<br>next
    line, 2 < 3.<p>No.<div class="ad">Buy this wonderful thing today for a very small price.</div><p>Last one.</p>
    <form>Your name <input> please send it</form><section id="comments"><p>I have read all of this and liked it a lot.</p></section>
    </article><aside>More of the same kind</aside><footer>&copy; all of us</footer></body></html>"""
    assert extract(page) == ["A title\n\nFirst paragraph <1> &amp; next line, 2 < 3.\n\nNo.\n\nLast one."]


def test_pages_without_an_article_give_their_running_text(extract):
    text = "This paragraph has a good number of words in a row and ends with a full stop."
    page = f"<div><a href=1>Home</a></div><div><a href=2>All news</a></div><div>{text}</div><div>{text}</div><div><a>Next</a></div>"
    assert extract(page) == [f"{text}\n\n{text}"]


def test_odd_pages(extract):
    long = "word " * 200_000
    pages = [None, "", "   ", "<", "<p", "<article>x", "<article><p title='a>b'>y</p></article>", "<script>never closed", f"<article>{long}"]
    assert extract(*pages) == ["", "", "", "", "", "x", "y", "", long.strip()]


def test_blocks_know_their_links():
    block = blocks_of("<p>one <a href=x>two three</a> four</p>")[0]
    assert (block.text, block.words, block.linked) == ("one two three four", 4, 0.5)
