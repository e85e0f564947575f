"""Page texts, url verdicts and benchmark leaks on small invented rows."""

from __future__ import annotations

import random

import pytest

from rillet.llm import leaks, pages, reputation
from rillet.llm.jobs import URL_RULES, judged_urls

PAGE = (
    '<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head><body>'
    '<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{before}{main}'
    '<div id="comments"><p>First!</p></div><aside>More</aside><form><label>Mail</label></form><footer>&copy; x</footer>'
)


@pytest.mark.parametrize("element", ["article", "main", 'div class="story"'])
def test_main_text_of_a_hosts_pages(spark, element):
    name = element.split()[0]
    title = "<h1>Title &amp; {}</h1>" if name == "div" else "<header><h1>Title &amp; {}</h1></header>"
    rows = []
    for k in range(6):
        main = f"<{element}>{title.format(k)}<p><b>One\n two<br>three<p>f&ouml;ur {k} <i>fi</i>ve</{name}>"
        rows.append((k, f"https://a.org/{k}", PAGE.format(before="<header>Site</header>", main=main), "x"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in pages.extract_main_text(df).collect()}
    assert found == {k: f"Title & {k}\nOne two three\nföur {k} five" for k in range(6)}


def test_slots_of_a_hosts_template(spark):
    legal = '<div class="legal"><p>Prices without warranty.</p></div>'
    rows, expected = [], {}
    for k in range(6):
        story = f"Story {k} " + "goes on and on " * 40
        title, text = f'<div class="title"><h1>Title {k}</h1></div>', f"<p>Our daily story</p><p>{story}</p>"
        # of c.org all pages are copies but for a counter
        for host, html in {
            "a.org": f'<body class="post-{k}"><h2>My site</h2><div>{title}<div class="body">{text}{legal}</div></div>{legal}',
            "c.org": f"<body><p>{'One text. ' * 40}</p><div>Seen {k} times</div>",
        }.items():
            rows.append((k, f"https://{host}/{k}", html))
        expected[k, "a.org"] = f"Title {k}\nOur daily story\n{story.strip()}"
        expected[k, "c.org"] = f"{('One text. ' * 40).strip()}\nSeen {k} times"
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.page_id, r.url.split("/")[2]): r.text for r in pages.extract_main_text(df).collect()}
    assert found == expected


def test_shared_text_of_an_unnamed_kind_is_template(spark):
    # one page of six lacks the element
    legal = ["" if k == 3 else '<div class="legal">Prices without warranty.</div>' for k in range(6)]
    rows = [(k, f"https://a.org/{k}", f"<main><p>A long enough story number {k}</p>{legal[k]}</main>") for k in range(6)]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"A long enough story number {k}" for k in range(6)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "http://b.org", "plain <b>te</b>xt < 3"), (4, "http://b.org", "<p>a<script>never closed"),
            (5, "http://b.org", "<nav>only</nav>"), (5, "http://b.org", '<p class="x>y">&lt;p&gt;</p><!-- open')]
    found = [tuple(r) for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    texts = {(i, url, text) for i, url, text in found}
    assert len(found) == 6
    assert texts == {(1, None, ""), (2, "x", ""), (3, "http://b.org", "plain text < 3"), (4, "http://b.org", "a"),
                     (5, "http://b.org", ""), (5, "http://b.org", "<p>")}


@pytest.mark.parametrize("wrapped", [
    '<body class="home has-sidebar"><div>{}</div>',
    '<body><article class="post tag-social">{}</article>',
    '<body><div id="page" class="no-sidebar">{}</div>',
    '<body><div class="with-sidebar"><main>{}</main><div id="comments">' + "<p>A long comment.</p>" * 9 + "</div></div>",
    '<body><article><div class="share-target">{}</div></article>',
])
def test_names_of_wrappers_do_not_hide_the_text(wrapped):
    text = '<h1>Title</h1><p>Some words of the text.</p><div class="social">Like</div>'
    page = f"<html>{wrapped.format(text)}<div class='sidebar'>More</div></body></html>"
    assert pages.main_text(page, None) == "Title\nSome words of the text."


@pytest.mark.parametrize(("page", "expected"), [
    ('<body><form id="all"><div><h1>Title</h1><p>{}</p></div><input type="hidden"></form></body>', "Title\n{}"),
    ("<body><form><article>Short.</article><div class='comments'>{}</div></form></body>", "Short."),
    ("<body><nav><a>Home</a><article><p>{}</p></article></body>", "Home\n{}"),
    ("<body><nav><a>Home</a></nav><p>{}</p><form><label>Your mail</label></form></body>", "{}"),
    ("<body><nav>{}</nav><p>Short.</p></body>", "Short."),
    ('<p>{} Please <a class="share-link">read the paper</a> before Monday.</p>', "{} Please read the paper before Monday."),
])
def test_elements_around_the_text_do_not_hide_it(page, expected):
    text = "A story of some length, told in full. " * 5 + "End."
    assert pages.main_text(page.format(text), None) == expected.format(text)


def test_a_long_advert_beside_a_short_article_is_dropped():
    assert pages.main_text(f'<div class="ad">{"Buy now! " * 9}</div><article><h1>Hi</h1></article>', None) == "Hi"


def test_common_lines_of_articles_stay():
    blocks = "".join(f"<article><p>Same line</p><p>{k}</p></article>" for k in range(2))
    assert pages.main_text(blocks, None) == "Same line\n0\nSame line\n1"


def test_url_rules(spark):
    urls = {
        "https://a.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.com/de/1": ("b.com", "/de/1", "com/de/", "block"),
        "http://b.com/fr/1": ("b.com", "/fr/1", "com/fr/", "allow"),
        "http://b.com?u=http://c.org/": ("b.com", "", None, "allow"),
        "http://bad.net/x": ("bad.net", "/x", None, "block"),
        "http://new.net/": ("new.net", "/", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    seen = [("bad.net", 1)] * 40 + [("good.net", 0)] * 400 + [("few.net", 1)] * 2 + [("good.net", None), (None, 0)]
    known = reputation.host_reputation(spark.createDataFrame(seen, "host string, bad int"))
    found = reputation.judge_urls(df, URL_RULES, known).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls


def test_reputation_is_shrunk(spark):
    seen = [("a.x.org", 1)] * 2 + [("b.x.org", 0)] * 50 + [("y.org", 0)] * 200 + [("z.com", 1)] * 90 + [("z.com", 0)] * 10
    found = {r.host: r for r in reputation.host_reputation(spark.createDataFrame(seen, "host string, bad int")).collect()}
    assert found["a.x.org"].rate < 1 and found["a.x.org"].lower < reputation.ACCEPTED_RATE < found["z.com"].lower
    assert found["y.org"].rate < 0.05 and all(0 <= r.lower <= r.rate <= 1 for r in found.values())
    assert reputation.host_reputation(spark.createDataFrame([], "host string, bad int")).count() == 0


def test_hosts_without_labels_are_judged_by_their_domain(spark, tmp_path):
    urls = [f"http://h{k % 4}.bad.net/{k}" for k in range(200)] + [f"http://good{k % 4}.net/{k}" for k in range(200)]
    rows = list(enumerate([*urls, "http://new.bad.net/", "http://new.net/"]))
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(k, int(k < 200)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.page_id: r.verdict for r in judged_urls(spark, str(tmp_path)).collect()}
    assert len(found) == 402 and (found[0], found[200], found[400]) == ("block", "allow", "block")


def test_sites_under_a_long_suffix_are_apart(spark):
    # hosts of one domain are alike, domains differ
    seen = [(f"h{h}.d{d}.com", int(k < (10, 90)[d % 2])) for d in range(10) for h in range(3) for k in range(100)]
    seen += [(f"spam{k}.co.uk", 1) for k in range(6) for _ in range(300)] + [("www.clean.co.uk", 0)] * 10
    found = {r.host: r for r in reputation.host_reputation(spark.createDataFrame(seen, "host string, bad int")).collect()}
    assert len(found) == 37
    assert found["www.clean.co.uk"].lower < reputation.ACCEPTED_RATE < found["spam1.co.uk"].lower


def similarity(a, b):
    a, b = ([tuple(x[k : k + 5]) for k in range(len(x) - 4)] for x in (a, b))
    shared = sum(min(a.count(x), b.count(x)) for x in set(a))
    return shared / (len(a) + len(b) - shared)


def test_leaks_equal_a_plain_search(spark):
    rng = random.Random(8)
    # invented words; items are planted in documents with a few words changed
    items = [[f"w{rng.randrange(300)}" for _ in range(rng.randrange(9, 60))] for _ in range(30)]
    documents = []
    for k in range(120):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(1, 150))]
        if k % 2:
            copy = list(rng.choice(items))
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
        documents.append(words)
    expected = {}
    for d, words in enumerate(documents):
        for i, item in enumerate(items):
            starts = range(max(1, len(words) - len(item) + 1))
            best = max((similarity(words[s : s + len(item)], item) if len(words) >= 5 else 0) for s in starts)
            if best >= 0.8:
                expected[d, i] = best
    df = spark.createDataFrame([(d, ", ".join(w).upper(), 1) for d, w in enumerate(documents)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in leaks.find_leaks(df, benchmark).collect()}
    assert len(expected) > 30 and found == pytest.approx(expected)
    assert leaks.find_leaks(df.limit(0), benchmark).count() == leaks.find_leaks(df, benchmark.limit(0)).count() == 0


def test_leaks_of_odd_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "two words"), (4, "two words more"), (3, "two words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Two words!"), (2, None), (3, " ")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in leaks.find_leaks(df, benchmark).collect()] == [(3, 1)]
