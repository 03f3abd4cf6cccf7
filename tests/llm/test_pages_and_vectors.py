"""Archives by a full round trip, wrappers on made-up sites, neighbours against brute force."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np

from tracklake.llm.html_wrappers import aligned, extract_main_text, folded
from tracklake.llm.vector_tree import nearest_neighbours
from tracklake.llm.warc import build_index, find_captures, read_records, url_key, write_archives

PAGES = "page_id long, url string, html string, key string"


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a.org/x?y=1", "same"), (2, "http://b.a.org/", "same"), (2, "http://b.a.org/", "same"), (3, None, None), (4, "", ""),
             (5, "http://[bad", "é" * 5000), (6, "http://a.org/x?y=1", "other"), (7, "http://a.org/a b\n", "line\r\n\r\nline"), (None, "x", "same")]
    df = spark.createDataFrame([(*p, "k") for p in pages], PAGES)
    folder = str(tmp_path / "archive")
    directory = build_index(write_archives(df, folder), folder, block=2)
    found = read_records(find_captures(df, directory, folder), folder).collect()
    want = Counter()
    for i, _, html in pages:
        data = (html or "").encode()
        last = max(p[0] or 0 for p in pages if (p[2] or "") == (html or ""))
        revisit = i is not None and i < last
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i, len(data), digest, "revisit" if revisit else "response", last if revisit else None, None if revisit else data] += 1
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found)
    assert got == want and directory.count() > 1
    some = find_captures(df.where("page_id = 1"), directory, folder)
    assert some.count() == 2 and url_key("https://www.a.org/b?c") == "org,a,www)/b?c"


def test_archive_without_pages(spark, tmp_path):
    none, folder = spark.createDataFrame([], PAGES), str(tmp_path / "archive")
    assert read_records(find_captures(none, build_index(write_archives(none, folder), folder), folder), folder).count() == 0


def test_wrappers():
    assert folded(list("abababc")) == ["a+", "b+", "c"]
    assert aligned(["h", "p+", "f"], ["h", "n", "p", "f"]) == ["h", "n?", "p+", "f"]


def test_main_text(spark):
    page = '<html><body><nav>Menu</nav><article><header><h1>A &amp; B</h1></header>{}</article><div class="comments"><p>Nice</p></div></body></html>'
    rows = [
        (1, "http://a.org/1", page.format("<p>One <b>t</b>wo<br>three\n four<script>x</script></p><aside>Ad</aside><p>five")),
        (2, "http://a.org/2", "<p>No article &lt;here&gt;</p><form>Search</form>"), (3, None, None), (4, "http://b.org", ""), (5, "b", "plain"),
    ]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame([(*r, "k") for r in rows], PAGES)).collect()}
    assert texts == {1: "A & B\n\nOne two three four\n\nfive", 2: "No article <here>", 3: "", 4: "", 5: "plain"}


def test_template_text_depends_on_the_host(spark):
    page = '<body><form><div class="has-sidebar"><div class="x1"><p>{}</p></div><div class="x2"><p>{}</p></div></div></form></body>'
    topics = "hats", "boats", "trees", "stones"
    rows = [(k, f"http://a.org/{k}", page.format("All about hats", f"A long story of {t}")) for k, t in enumerate(topics)]
    rows += [(k + 10, f"http://b.org/{k}", page.format(f"All about {t}", "A long story of hats")) for k, t in enumerate(topics)]
    texts = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame([(*r, "k") for r in rows], PAGES)).collect()}
    assert rows[0][2] == rows[4][2]
    assert texts == {k: f"A long story of {t}" for k, t in enumerate(topics)} | {k + 10: f"All about {t}" for k, t in enumerate(topics)}


def test_headings_that_articles_share_stay(spark):
    # Made-up articles with the same headings, and the same notice in a box of its own.
    page = "<body><div>Site</div><article><h1>T{0}</h1><h2>Overview</h2><p>All of {0} text {0}.</p><div class=zz><p>Buy now</p></div><h2>References</h2><p>See {0}.</p></article></body>"
    names = ["one", "two", "three", "four", "five"]
    pages = spark.createDataFrame([(k, "http://a.b/", page.format(n)) for k, n in enumerate(names)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {k: f"T{n}\n\nOverview\n\nAll of {n} text {n}.\n\nReferences\n\nSee {n}." for k, n in enumerate(names)}


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 8)) + 4 * rng.normal(size=(20, 8)).repeat(150, axis=0)
    x[500:900] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [None] + [1.0] * 7), (9005, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10, block=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -np.round(score, 9)))[:10]) & {i for i, _ in got[q]})
        assert all(abs(s - x[i] @ x[q]) < 1e-9 for i, s in got[q]) and len(got[q]) == 10
    assert len(got) == 150 and hits >= 0.9 * 1500
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_far_vectors_get_all_neighbours(spark):
    """A few vectors far from a large group fill small leaves of their own."""
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(size=(1500, 6)) * 0.01 + np.eye(6)[k] * 5 for k in range(2)] + [rng.normal(size=(4, 6)) * 0.01 - 9])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id >= 3000"), k=10, recall=0.01).groupBy("query_id").count().collect()
    assert sorted(map(tuple, got)) == [(k, 10) for k in range(3000, 3004)]
