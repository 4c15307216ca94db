"""Operators on web pages, and the corpus pipeline. Pages are made up for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from inciscreen.llm import html_extract, url_filter


def blocks(source):
    return html_extract.Page(source).blocks


def test_blocks_of_a_page():
    source = """<!-- x <p>no</p> --><head><title>T</title><script>var t="</p>";</script></head><nav><ul><li>menu</li></ul></nav>
      <div class="side ad">buy</div><p>One <b>bo</b>ld &amp; br<br>eak<p>Two 1 < 2<div id='comments'><p>reply</p></div><p title="a>b">Three</p><footer>end</footer>"""
    assert blocks(source) == ["One bold & br eak", "Two 1 < 2", "Three"]


def test_broken_markup():
    assert blocks("<p>" * 20000 + "deep") == ["deep"]
    assert blocks("<div>" * 3000 + "deep" + "</p></b>" * 10) == ["deep"]
    assert blocks("a<script>never closed") == ["a"]
    assert blocks("<") == ["<"]
    assert blocks("") == []


def sentence(rng, n=30):
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(9000)}" for _ in range(n))


def test_unmarked_boilerplate_goes_and_shared_passages_of_articles_stay(spark):
    rng = random.Random(1)
    banner, shared = sentence(rng, 20), sentence(rng, 40)
    rows, expected = [], {}
    for k in range(40):
        body = [sentence(rng) for _ in range(3)]
        if k % 2:
            rows.append((k, f"http://plain.test/{k}", f"<body><div><p>{banner}</p>{''.join(f'<p>{b}</p>' for b in body)}<p>{banner}</p></div></body>"))
            expected[k] = " ".join(body)
        else:
            rows.append((k, f"http://Marked.test/{k}", f"<div><p>{banner}</p></div><article><h1>Title {k}</h1><p>{shared}</p>{''.join(f'<p>{b}</p>' for b in body)}</article>"))
            expected[k] = " ".join([f"Title {k}", shared, *body])
    rows += [(90, None, None), (91, "http://plain.test/x", ""), (92, "no scheme", "<p>only text</p>")]
    expected |= {90: "", 91: "", 92: "only text"}
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, host string, part int")
    for group in (400, 15):
        assert {r.page_id: r.text for r in html_extract.extract(pages, group).collect()} == expected
    assert html_extract.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("source,expected", [
    ("<p title=Bob's>First part</p><p>it's second</p><p>third</p>", "First part it's second third"),
    ("<div class='content has-sidebar share-enabled'><article><p>Text</p><section class=related-work>More</section></article></div>", "Text More"),
    ("<form class='page'><div class=sidebar>No</div><article>Yes <span class=ad>no</span> and yes</article></form>", "Yes and yes"),
    ("<article>Text</article><ol class=comment-list><li><article>A reader's view</article></li></ol>", "Text"),
    ("<article><p title = 'a > b' lang=de>One</p> 1 < 2 <b", "One 1 < 2 <b"),
])
def test_single_pages(source, expected):
    page = html_extract.Page(source)
    assert html_extract.main_texts([(page.blocks, page.owners, page.parents, page.articles)]) == [expected]


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    for source in ("<a " * 300_000, "<a " * 300_000 + ">", "<a ='" * 200_000, "<! " * 300_000):
        html_extract.Page(source)
    assert time.perf_counter() - start < 20


def test_repeated_runs_decide_on_unmarked_pages(spark, monkeypatch):
    rng = random.Random(9)
    banner = sentence(rng, 20)
    bodies = [sentence(rng, 40) for _ in range(6)]
    rows = [(k, "http://a.test/", f"<div><p>{banner}</p><p>{body}</p></div>") for k, body in enumerate(bodies)]
    parsed = [html_extract.Page(r[2]) for r in rows]
    texts = lambda: html_extract.main_texts([(p.blocks, p.owners, p.parents, p.articles) for p in parsed])
    assert texts() == bodies
    monkeypatch.setattr(html_extract, "repeats", lambda words, *_: words * 0)
    assert texts() != bodies


def test_runs_are_counted_over_all_pages_of_a_split_host(spark):
    rng = random.Random(3)
    banner, bodies = sentence(rng, 20), [sentence(rng, 40) for _ in range(12)]
    rows = [(k, f"http://a.test/{k}", f"<div><p>{banner}</p><p>{body}</p></div>") for k, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for group in (2, 400):
        assert {r.page_id: r.text for r in html_extract.extract(pages, group).collect()} == dict(enumerate(bodies))


def test_copied_articles_are_found_beside_unique_text(spark):
    rng = random.Random(5)
    copied = sentence(rng, 60)
    pages = [(k, f"http://news.test/{k}", f"<div>{sentence(rng, 12)}</div><article><p>{copied}</p></article>") for k in range(2)]
    pages += [(k, f"http://wire.test/{k}", f"<div>{sentence(rng, 12)}</div><article><p>{copied}</p></article>") for k in range(2, 12)]
    found = html_extract.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == [copied] * 12


def test_hosts_paths_and_rules(spark):
    urls = {
        "http://Example.com/en/a?b#c": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://a.example.com/e": ("a.example.com", "/e", "com/", "allow"),
        "http://shop.net/es/1": ("shop.net", "/es/1", "net/es/", "block"),
        "http://com?x": ("com", "", None, "allow"),
        "http://notcom/": ("notcom", "/", None, "allow"),
        "HTTP://É.ORG#/a": ("É.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([], "page_id long, bad boolean")
    found = url_filter.judge(pages, outcomes).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(urls.values())
    assert url_filter.judge(pages.limit(0), outcomes).count() == 0


def test_reputation_leans_on_the_domain(spark):
    rows = [(k, f"http://a{k % 10}.spam.org/{k}", True) for k in range(200)] + [(k, f"http://b{k % 10}.fine.org/{k}", False) for k in range(200, 400)]
    rows += [(500, "http://new.spam.org/", None), (501, "http://new.fine.org/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r.page_id: r for r in url_filter.judge(pages, pages.select("page_id", "bad")).collect()}
    assert [found[k].verdict for k in (0, 200, 500, 501)] == ["block", "allow", "block", "allow"]
    assert found[0].bound > found[500].bound


def test_registered_domains(spark):
    hosts = spark.createDataFrame([("a.b.example.co.uk",), ("www.example.com",), ("localhost",), ("",)], "host string")
    assert [r[0] for r in hosts.select(url_filter.registered_domain(F.col("host"))).collect()] == ["example.co.uk", "example.com", "localhost", ""]


def test_pipeline_stages_act_on_what_they_find(spark, tmp_path):
    rng = random.Random(6)
    leak = sentence(rng, 30)
    words = "the weather was nice and they went with their friends through this town and back".split()
    prose = lambda: " ".join(rng.choices(words, k=60)) + " " + sentence(rng, 30)
    twin = prose()
    texts = {k: prose() for k in range(20)} | {20: twin, 21: twin, 22: f"{prose()} {leak}", 23: f"{prose()} token={'0a' * 20}", 24: "12 34 !!", 25: None}  # made-up token
    rows = [(k, t, "en", "site", len(t or "")) for k, t in texts.items()] + [(21, twin, "en", "site", len(twin)), (3, texts[3], "en", "site", len(texts[3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert left["language ID"] == sorted([*range(24), 3, 21])
    assert left["SimHash near-dedup"] == [*range(21), 22, 23]
    assert left["benchmark decontamination"] == [*range(21), 23]
    cleaned = docs.where("doc_id = 23").first()
    assert cleaned.text.endswith(" [secret]") and cleaned.n_chars == len(cleaned.text)
    assert docs.where("doc_id = 5").first().text == texts[5]
    coded = corpus_pipeline.run(spark, str(tmp_path))
    assert coded.count() == 22 and coded.where("n_tokens = size(ids)").count() == 22


def test_unlike_texts_with_null_or_equal_ids_stay(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[4]), (9, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (9, texts[5])], key=str)
