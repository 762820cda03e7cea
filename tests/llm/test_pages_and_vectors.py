import html
import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import adaptive_search, page_templates, pivot_search, url_filter
from tests.conftest import sf_dir


def test_main_text_of_the_sample_pages(spark):
    pages = spark.read.parquet(sf_dir("sf0.01") + "/pages.parquet").collect()
    got = {r["page_id"]: r["text"] for r in page_templates.run_main_text(spark, sf_dir("sf0.01")).collect()}
    for page in pages:
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        parts = re.split(r"</?(?:p|h1)>", article.replace("<br>", " "))
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts]
        assert got[page["page_id"]] == "\n".join(filter(None, texts))


def test_main_text_without_article_elements(spark):
    # Made-up pages of one host; only the template tells its text from the boxes around it.
    page = ('<body><div class="top">Shop</div><div class="box7">We are closed on Sundays.</div>'
            '<div class="c"><h2>T{0} &amp; co</h2>First{0}  line<p>long text {0} goes on and on'
            '<div class="comments">nice!</div></div><form>Name</form></body>')
    rows = [(i, "https://a.example/x", page.format(i * 37)) for i in range(8)]
    rows += [(8, None, None), (9, "nowhere", ""), (10, "https://b.example", "<p>alone<br>here")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = {r["page_id"]: r["text"] for r in page_templates.with_main_text(pages).collect()}
    assert got[2] == "T74 & co\nFirst74 line\nlong text 74 goes on and on"
    assert (got[8], got[9], got[10]) == ("", "", "alone here")
    assert page_templates.with_main_text(pages.limit(0)).count() == 0


def test_names_of_containers_that_hold_the_text_do_not_drop_it():
    text = "A long story that goes on. " * 9
    for page in ('<article class="post comments-open"><p>{}</p></article>', '<body class="sidebar"><p>{}</p></body>',
                 '<main class="widget"><div class="social-history">{}</div></main>', '<div class="banner">{}</div>'):
        page = page.format(text) + '<div class="comments">nice!</div>'  # made-up page
        assert page_templates.main_text(page, None, None) == text.strip()
    page = '<article><div class="article-header">By A</div><div class="share">Send</div>Story</article>'
    assert page_templates.main_text(page, None, None) == "By A\nStory"


def test_single_pages_of_unusual_form(spark):
    # Made-up pages, each alone on its host.
    text = "A long story that goes on. " * 9
    foot = "<footer>Imprint and contact</footer>"
    rows = [f"<body><form><div class='c'><p>{text}</p></div><label>Name</label></form>{foot}</body>",
            f"<html><head><title>T</title><body><p>{text}</p>{foot}</body>",
            f"<html><head><title>T</title><p>{text}</p>{foot}",
            f"<body><div class='c'><p>{text}</p></div><div class='comment-list'>nice!</div>{foot}<a href='/broken"]
    rows = [(i, f"https://h{i}.example/x", row) for i, row in enumerate(rows)]
    rows += [(10 + i, "https://six.example/x", rows[3][2].replace("story", f"story {i}")) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in page_templates.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: text.strip() for i in range(4)} | {10 + i: text.strip().replace("story", f"story {i}") for i in range(6)}


def test_long_broken_pages_take_seconds():
    for part in ("<a ", "<div>x", "<!", "<script ", "<b '", "</div>x"):
        start = time.monotonic()
        page_templates.main_text(part * (1_000_000 // len(part)), None, None)
        assert time.monotonic() - start < 20, part


def test_copies_of_one_article_keep_their_text(spark):
    # Made-up copies of one page, of which only the date outside of the article differs.
    page = '<body><div class="date">{}</div><article><div class="a">One half.</div><div class="b">The other.</div></article></body>'
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["text"] for r in page_templates.with_main_text(pages).collect()}
    assert got == {"One half.\nThe other."}


def test_all_articles_of_a_page_are_kept(spark):
    # Made-up pages with two articles of different classes; one host has a template, the other a single page.
    page = '<body><div class="all"><article class="a">First {0}</article><article class="b">Other {0}</article></div></body>'
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)] + [(6, "https://b.example", page.format(6))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_templates.with_main_text(pages).collect()}
    assert got == {i: f"First {i}\nOther {i}" for i in range(7)}


def test_the_template_goes_before_the_article_element(spark):
    # Made-up pages whose only article element is a teaser next to the text.
    page = '<body><article class="teaser">See {0}</article><div class="text">A long story, number {0}, goes on.</div></body>'
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_templates.with_main_text(pages).collect()}
    assert got == {i: f"A long story, number {i}, goes on." for i in range(6)}


def test_url_parts_and_rules(spark):
    urls = {"http://A.example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "x://example.org/en/12#f": ("example.org", "/en/12", "example.org/en/1", "block"),
            "https://b.org/": ("b.org", "/", "org/", "allow"),
            "https://b.com/de/1": ("b.com", "/de/1", "com/de/", "block")}
    pages = spark.createDataFrame([(u, "x") for u in [*urls, None, "nowhere", "a://"]], "url string, score string")
    got = {r["url"]: r for r in url_filter.judge(pages, url_filter.RULES).collect()}
    for url, expected in urls.items():
        assert tuple(got[url][c] for c in ("host", "path", "rule", "verdict")) == expected
    for url in (None, "nowhere", "a://"):
        assert (got[url]["host"], got[url]["path"], got[url]["rule"]) == ("", "", None)
        assert got[url]["verdict"] in ("allow", "block")
    assert url_filter.judge(pages.limit(0), url_filter.RULES).count() == 0


def test_models_tell_unruled_urls_apart(spark):
    rng = random.Random(3)
    def word(letters):
        return "".join(rng.choice(letters) for _ in range(12))
    rows = [(f"http://x.org/{word('abcd')}",) for _ in range(300)] + [(f"http://x.com/de/{word('wxyz')}",) for _ in range(300)]
    rows += [(f"http://x.net/{word('abcd')}",) for _ in range(50)] + [(f"http://x.net/{word('wxyz')}",) for _ in range(50)]
    judged = url_filter.judge(spark.createDataFrame(rows, "url string"), url_filter.RULES).where("rule IS NULL")
    right = judged.select((F.col("path").rlike("^/[abcd]+$") == (F.col("verdict") == "allow")).alias("r")).collect()
    assert np.mean([r["r"] for r in right]) > 0.95


def vectors(rng, rows):
    """Made-up vectors with one that repeats on a third of the rows."""
    made = rng.normal(size=(rows, 8))
    made[::3] = made[0]
    return made


def test_largest_products_equal_brute_force(spark):
    made = np.floor(20 * vectors(np.random.default_rng(5), 700)).astype(int)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, vector array<long>")
    got = pivot_search.largest_products(rows, rows.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 700, 10):
        scores = made @ made[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected += [(q, r + 1, i, scores[i]) for r, i in enumerate(order)]
    assert [tuple(r) for r in got] == expected


def test_nearest_cosines_reach_most_neighbours(spark):
    made = np.random.default_rng(6).normal(size=(900, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, vector array<double>")
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in
           adaptive_search.nearest_cosines(rows, rows.where("vec_id % 10 = 0")).collect()}
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    best = {(q, int(i)) for q in range(0, 900, 10) for i in np.argsort(-(unit @ unit[q]))[1:6]}
    assert len(best & set(got)) / len(best) >= 0.9
    assert all(abs(score - unit[q] @ unit[i]) < 1e-12 for (q, i), score in got.items())


def test_searches_of_repeated_rows_find_all_neighbours(spark):
    made = np.floor(20 * vectors(np.random.default_rng(7), 300)).astype(int)
    made[::3] *= 9  # the vector that repeats has the largest products with itself
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)] * 2, "vec_id long, vector array<long>")
    for search in (pivot_search.largest_products, adaptive_search.nearest_cosines):
        got = search(rows, rows.where("vec_id % 60 = 0")).collect()
        assert len(got) == 25 and all(r["vec_id"] % 3 == 0 for r in got)


def test_equal_cosines_go_to_the_smaller_id(spark):
    made = np.random.default_rng(8).normal(size=(40, 24))
    rows = [(i, made[i % 40].tolist()) for i in range(600)]  # each vector has fifteen ids
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = adaptive_search.nearest_cosines(vectors, vectors.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect()
    expected = [(q, [i for i in range(q % 40, 600, 40) if i != q][:5]) for q in range(0, 600, 10)]
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(q, i) for q, ids in expected for i in ids]


def test_searches_of_odd_vectors(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, 1.0]), (50, [1.0, 0.5]), (50, [1.0, 0.5]), (1, None), (2, []), (3, [nan, 1.0]), (4, [inf, 1.0]),
            (5, [None, 1.0]), (None, [1.0, 1.0]), (6, [0.0, 0.0])]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for name, frame in (("odd", embeddings), ("none", embeddings.limit(0))):
        frame.write.parquet(f"{scratch}/{name}/embeddings.parquet")
    found = pivot_search.run_largest_products(spark, f"{scratch}/odd").orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 50, 65536), (0, 2, 6, 0), (50, 1, 0, 65536), (50, 2, 6, 0)]
    found = adaptive_search.run_nearest_cosines(spark, f"{scratch}/odd").orderBy("query_id", "rank").collect()
    assert [tuple(r)[:3] for r in found] == [(0, 1, 50), (50, 1, 0)]
    assert pivot_search.run_largest_products(spark, f"{scratch}/none").count() == 0
    assert adaptive_search.run_nearest_cosines(spark, f"{scratch}/none").count() == 0
