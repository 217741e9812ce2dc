"""Web page operators on small pages made up for the tests."""

import hashlib
import random
import uuid

import pytest

from mention_analytics.llm import page_text, warc

PAGES = [
    (1, "http://a.example/x/1", "<nav>Menu</nav><article><h1>Title</h1><p>One &amp; two<br>three  four</p><div class='ad'>Buy</div><p>End</article><footer>F</footer>"),
    (2, "http://b.example/n/1", "<div><p>Our motto</p><p>First story</p><p>Call us</p></div>"),
    (3, "http://b.example/n/2", "<div><p>Our motto</p><p>Another story, longer than that</p><p>Call us</p></div>"),
    (4, "http://c.example/", "<p>Alone</p><script>x()</script><div id='comments'><p>Nice</p></div>"),
    (5, None, None),
    (6, "http://d.example/", ""),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, text string")


def test_main_text(pages):
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert found == {1: "Title\n\nOne & two three four\n\nEnd", 2: "First story", 3: "Another story, longer than that", 4: "Alone", 5: "", 6: ""}


def test_furniture_ends_where_its_end_tag_is_left_out():
    lines = lambda html: page_text.page_lines(html)[0]
    assert lines('<article><p class="notice">Sign up<p>Real text</p><p>More</p></article>') == ["Real text", "More"]
    assert lines('<ul><li class="share">Share<ul><li>x<li>y</ul><li>Fact</ul>End') == ["Fact", "End"]
    assert lines('<dl><dt class="ad">Buy<dd>Fact</dl><div><p class="ad">Buy</div>End') == ["Fact", "End"]
    assert lines('<table><tr class="ad"><td>Buy<tr><td class="ad">Buy<td>Fact</table>End') == ["Fact", "End"]


def test_articles_in_furniture_are_furniture():
    lines = lambda html: page_text.page_lines(html)[0]
    aside = '<aside><article>Teaser</article></aside>'
    assert lines(f'{aside}<article>Story</article><section id="comments"><article>Nice</article></section>') == ["Story"]
    assert lines('<main><p>Story</p><article class="comment">Nice</article></main>') == ["Story"]
    assert lines('<article class="category-social">Story</article>') == ["Story"]
    # The end tag of the menu or of the notice is missing.
    assert lines("<nav>Menu<article>Story</article>") == lines('<div><div class="ad">Buy<article>Story</article></div>') == ["Story"]


def test_pages_with_an_article_are_compared_with_their_neighbour(spark):
    # What surrounds the short articles is longer than they are, but stands on both pages.
    site = "".join(f"<div>Opening hours and address of branch number {i}</div>" for i in range(3))
    html = [f"<body>{site}<article><p>Story {i} tells of the fair that came to the town.</p><p>Same end.</p></article></body>" for i in range(2)]
    pages = spark.createDataFrame([(i, f"https://a.example/news/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages.coalesce(1)).collect()}
    assert found == {i: f"Story {i} tells of the fair that came to the town.\n\nSame end." for i in range(2)}


def test_copies_of_a_page_keep_their_text():
    assert page_text.own_lines(["a long story", "end"], ["a long story", "end"]) == ["a long story", "end"]


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_archives_give_back_every_page(spark, pages, scratch_dir, small_splits):
    big = "<p>é\r\n\r\nWARC/1.0\r\n</p>" * 100
    more = [(10 + i, f"http://www.e.example/{i % 2}", big) for i in range(4)]
    collection, folders = str(uuid.uuid4()), {f"{scratch_dir}/{day}": f"2020-01-0{day}T00:00:00Z" for day in (2, 1, 3)}
    table = pages.union(spark.createDataFrame([(*p, "") for p in more], pages.schema)).coalesce(1)
    for folder, captured in folders.items():
        warc.write_archives(table, folder, collection, captured)
    rows = warc.capture_histories(spark, list(folders), collection).collect()
    keys = [(r["url_key"], r["captured"], r["page_id"]) for r in rows]
    assert keys == sorted(keys)
    found = {(r["captured"], r["page_id"]): r for r in rows}
    assert len(rows) == len(found) == 3 * len(PAGES + more)
    for captured in folders.values():
        for page_id, url, html in PAGES + more:
            payload = (html or "").encode()
            row = found[captured, page_id]
            assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (url, len(payload), hashlib.sha1(payload).hexdigest())
            assert (row["record_type"], row["refers_to"]) == (("revisit", 13) if 10 <= page_id < 13 else ("response", None))
            head, _, fetched = warc.fetch_record(spark, row["archive"], row["offset"], row["record_bytes"])
            assert (head["warc-record-id"], head["warc-date"]) == (f"<urn:page:{page_id}>", captured)
            assert fetched == (b"" if row["record_type"] == "revisit" else payload)


def test_archives_of_odd_tables(spark, pages, scratch_dir):
    collection = str(uuid.uuid4())
    warc.write_archives(pages.where("false"), f"{scratch_dir}/none", collection, "2020-01-01T00:00:00Z")
    assert warc.capture_histories(spark, f"{scratch_dir}/none", collection).count() == 0
    odd = spark.createDataFrame([(None, "http://a.example/", "x"), (1, "http://a.example/", "x"), (1, "http://a.example/", "x")], "page_id long, url string, html string")
    warc.write_archives(odd, f"{scratch_dir}/odd", collection, "2020-01-01T00:00:00Z")
    assert [r["page_id"] for r in warc.capture_histories(spark, f"{scratch_dir}/odd", collection).collect()] == [None, 1, 1]


def test_blocks_are_merged_while_they_come_in():
    rng = random.Random(2)
    row = lambda: (rng.choice("abc"), str(rng.randint(0, 9)), rng.choice([None, *range(50)]))
    runs = [sorted((row() for _ in range(200)), key=warc.order) for _ in range(6)]
    blocks = sorted((run[i : i + 7] for run in runs for i in range(0, 200, 7)), key=lambda b: warc.order(b[0]))
    parts = list(warc.merge_blocks(blocks, merged=40))
    assert [warc.order(r) for part in parts for r in part] == sorted(warc.order(r) for run in runs for r in run)
    assert max(map(len, parts)) <= 40 + 7 * (1 + len(runs))


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    runs = [sorted((rng.randint(0, 50), k) for _ in range(rng.randint(0, 20))) for k in range(7)]
    merged = [key for key, _ in warc.LoserTree([[(key, None) for key in run] for run in runs])]
    assert merged == sorted(x for run in runs for x in run)
    assert list(warc.LoserTree([])) == []


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="content has-sidebar"><article>Story</article><p>x</p></div>', ["Story"]),
    ('<body><div class="wrapper has-sidebar"><p>Text</p></div></body>', ["Text"]),
    ('<div class="page-sidebar-left"><article>A long story</article><aside>x</aside></div>', ["A long story"]),
    ('<form id="aspnetForm"><article>Story</article></form>', ["Story"]),
    ('<form id="page"><p>Real text</p><p>More</p><input></form>', ["Real text", "More"]),
    ('<article><div class="social-history">A</div><p class="share-price">B</p></article>', ["A", "B"]),
    (f'<article>Teaser</article><div>{"Real text " * 9}</div>', ["Teaser", ("Real text " * 9).strip()]),
    ("<details><summary>More</summary>Body</details>", ["More", "Body"]),
    ("<title>Name</title><p>Text</p>", ["Text"]),
    ('<div class="share-buttons">S</div><div id="siteFooter">F</div><div class="cookie-note">C</div><p>Text</p>', ["Text"]),
    ('<p>Text</p><section id="comments"><article>A comment far longer than the text</article></section>', ["Text"]),
    ('<article>Story</article><form><p>Write to us, we answer all letters</p></form>', ["Story"]),
])
def test_wrappers_stay_and_furniture_goes(html, text):
    assert page_text.page_lines(html)[0] == text


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = (rng.choices("abcde", k=rng.randint(0, 12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = sorted(page_text.common_lines(a, b))
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_no_pages(pages):
    assert page_text.extract_text(pages.where("false")).count() == 0
