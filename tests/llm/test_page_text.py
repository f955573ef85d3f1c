from pyspark.sql import functions as F

from chronofeat.llm.page_text import extract_text, main_text

# Pages made up for the test.
BODY = "<h1>A  title</h1><p>First &amp; foremost\n a <b>bold</b> word.<p>Second, with a<br>break.</p><ul><li>One point</li></ul><p>Last words here.</p>"
TEXT = "A title\nFirst & foremost a bold word.\nSecond, with a break.\nOne point\nLast words here."
AROUND = (
    "<!DOCTYPE html><html><head><title>A title</title><script>var a='</p>words in a script';</script></head><body>"
    "<header>Site name</header><nav><ul><li><a href='/'>Home</a></li><li><a href='/x>y'>More</a></li></ul></nav>"
    "<div class=\"ad\">Buy this now, it is a very good thing to have at home.</div>{}"
    "<div id='comments'><p>I have read this and I like it very much indeed.</p></div>"
    "<form><label>Your name</label></form><footer>&copy; somebody</footer>"
)


def test_finds_the_main_text(spark):
    pages = [AROUND.format(f"<article>{BODY}</article>")] * 30 + [
        AROUND.format(f"<div>{BODY}</div>"),
        AROUND.format("<article><h1>Short</h1></article>"),
        f"<article>{BODY}",
        AROUND.format("<article></article>"),
        "no markup at all",
        "",
        None,
        "<p>" + "long " * 200_000,
    ]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("text", F.lit("old"))
    got = {r["page_id"]: r for r in extract_text(frame).collect()}
    assert {got[n]["text"] for n in range(32)} - {"Short"} == {TEXT}
    assert [got[n]["text"] for n in range(31, 37)] == ["Short", TEXT, "", "no markup at all", "", ""]
    assert got[37]["n_chars"] == 200_000 * 5 - 1
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert extract_text(frame.limit(0)).count() == 0


def test_text_with_elements_that_no_marked_page_has(spark):
    marked = AROUND.format("<article><h1>A title</h1><p>Some plain words of a text.</p></article>")
    outside = "<div>Top</div><section>Site</section>" + marked
    body = (
        "<div><h1>A title</h1><div>First words with <a href='/x'>a link</a> in them.</div><ul><li>One point</li>"
        "<li><a href='/y'>Another point</a></li></ul><section>Words in a section.</section><div>The last words stand here.</div></div>"
    )
    text = "A title\nFirst words with a link in them.\nOne point\nAnother point\nWords in a section.\nThe last words stand here."
    several = "<article><p>The first of two texts.</p></article><article><p>The second of two texts.</p></article>"
    pages = [marked] * 20 + [outside] * 20 + [AROUND.format(body), AROUND.format(several), AROUND.format(f"<article>{body}<ul><li>End</li></ul></article>")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()}
    assert {got[n] for n in range(40)} == {"A title\nSome plain words of a text."}
    assert [got[n] for n in (40, 41, 42)] == [text, "The first of two texts.\nThe second of two texts.", text + "\nEnd"]


def test_wrappers_named_like_something_else_keep_their_text():
    inner = AROUND.partition("<body>")[2]
    wrappers = ["<form action='/'>{}</form>", *("<div class='%s'>{}</div>" % name for name in ("content-sidebar-wrap", "page has-sidebar", "no-sidebar", "sidebar"))]
    long = BODY + "<p>" + "More words of the text. " * 20 + "</p>"
    for wrapper in wrappers:
        for marked in ("<article>{}</article>", "<main>{}</main>", "<div>{}</div>"):
            page = "<html><body>" + wrapper.format(inner.format(marked.format(long)).replace("<form>", "<div class='main-menu'>").replace("</form>", "</div>"))
            assert main_text(page, {}) == TEXT + "\n" + ("More words of the text. " * 20).strip(), page[:80]


def test_comments_longer_than_the_text_are_left_out():
    comments = "<div class='comment-list'>" + "<article><p>I have read this and like it.</p></article>" * 20 + "</div>"
    assert main_text(f"<article>{BODY}</article>{comments}", {}) == TEXT
    assert main_text(f"<div>{BODY}</div>{comments.replace('article', 'div')}", {}) == TEXT


def test_a_short_marked_text_wins_over_longer_text_beside_it():
    teasers = "<div>" + "<p>Another story that you may want to read today.</p>" * 4 + "</div>"
    assert main_text(f"<article><p>A very short text of only nine words here.</p></article>{teasers}", {}) == "A very short text of only nine words here."


def test_compound_names_are_set_aside():
    for name in ("user-comments", "reader-comments", "post-comments", "site-footer", "gdpr-banner", "adsbygoogle", "main-menu", "share-buttons", "comment-list"):
        page = f"<article>{BODY}<div class='x {name}'><p>These words stand in the article but are none of its own.</p></div></article>"
        assert main_text(page, {}) == TEXT, name


def test_learned_classes_keep_other_text_out(spark):
    teasers = "<div class='latest-{}'>" + "<p>Another story that you may want to read today.</p>" * 3 + "</div>"
    marked = [f"<div class='story'><article>{BODY}</article></div>{teasers.format(n)}" for n in range(40)]
    unmarked = f"{teasers.format(77)}<div class='story'>{BODY}</div>{teasers.format(78)}"
    frame = spark.createDataFrame([(n, page) for n, page in enumerate([*marked, unmarked])], "page_id long, html string")
    assert {r["text"] for r in extract_text(frame).collect()} == {TEXT}
    assert main_text(unmarked, {}) != TEXT  # only the learned scores tell the two apart
