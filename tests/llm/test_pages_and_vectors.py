"""Web pages and embeddings: exact round trips and brute-force search."""

import hashlib
import time
from collections import Counter

import numpy as np

from cityline.llm import main_text, nearest, web_archive

PARAGRAPH = "This made-up paragraph is long enough to look like the text of an article, and it has no links. "


def test_main_text_leaves_out_what_surrounds_the_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="home">
    <header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies to give you the best experience on our website, now and later.</div>
    <article><header><h1>Fish &amp; chips</h1></header><p>{PARAGRAPH}<b>Bold</b>  text<br>here.<p>Short.</p>
    <aside>Also read this</aside><script>var x = "<p>no</p>";</script><p>{PARAGRAPH}</p></article>
    <section id="comments"><p>{PARAGRAPH}</p></section><form>Name <input name=n></form><footer>&copy; Us</footer>"""
    text = PARAGRAPH.strip()
    assert main_text.extract(page) == f"Fish & chips\n\n{text} Bold text here.\n\nShort.\n\n{text}"
    plain = f"<div><a href=/>Start</a> <a href=/b>More</a></div><div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div>"
    assert main_text.extract(plain) == f"{text}\n\n{text}"
    assert [main_text.extract(html) for html in (None, "", "<p> </p>", "<script>x")] == [""] * 4


def test_main_text_keeps_articles_inside_forms_and_named_wrappers():
    text = PARAGRAPH.strip()
    article, both = f"<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>", f"{text}\n\n{text}"
    side = "<div class=sidebar><p>Subscribe to our made-up letter, which tells you once a week what else we wrote.</p></div>"
    assert main_text.extract(f"<form id=aspnetForm><div id=menu><a href=/>Home</a></div><div>{article}</div>{side}</form>") == both
    assert main_text.extract(f"<div class='content has-sidebar'>{article}</div>{side}") == both
    assert main_text.extract(f"<div id=banner><h1>Site</h1></div><div class='page share'><div class=entry>{article}</div>{side}</div>") == both
    comments = f"<div id=comments>{'<article>' + article + '</article>'}{article}</div>"
    assert main_text.extract(f"<div class='content no-sidebar'>{article}</div>{comments}") == both
    assert main_text.extract(f"<form><select><option>One<option>Two</select></form><article>{article}</article>") == both


def test_main_text_keeps_short_articles():
    line = "This made-up article has a single paragraph of ninety characters or so, and then one word."
    assert main_text.extract(f"<div><p>{line}</p><p>Yes.</p></div>") == f"{line}\n\nYes."
    assert main_text.extract("<p>A page with just this short sentence.</p>") == "A page with just this short sentence."
    assert main_text.extract("<body>Plain words") == "Plain words"
    replies = [f"Reply {i}." for i in range(30)]
    assert main_text.extract(f"<div><p>{line}</p>{''.join(f'<p>{r}</p>' for r in replies)}</div>") == "\n\n".join([line, *replies])


def test_main_text_survives_broken_markup():
    text = PARAGRAPH.strip()
    for broken in ("<![foo[bar]]>", "<![CDATA[x]]>", "<button>", "<svg><select>", "</div></section></button>", "<!>", "<a name=top>", "<div class>"):
        assert main_text.extract(f"{broken}<p>{PARAGRAPH}</p><p>{PARAGRAPH}</p>") == f"{text}\n\n{text}", broken
    assert main_text.extract(f"<p>{PARAGRAPH}<button>Like<svg><title>Icon</title></svg></button></p><p>{PARAGRAPH}</p>") == f"{text}\n\n{text}"
    for odd in ("<![", "<!", "<", "&#xD800;&#99999999999;", "<![x", "</", "<p", "<!--"):
        main_text.extract(odd)


def test_main_text_knows_joined_and_camel_case_names():
    text = PARAGRAPH.strip()
    for name in ("class=commentlist", "id=userComments", "class=siteFooter", "id=mainNav", "class='x commentSection'"):
        assert main_text.extract(f"<div><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></div><div {name}><p>{PARAGRAPH}</p></div>") == f"{text}\n\n{text}", name


def test_main_text_reads_long_pages_in_proportional_time():
    def seconds(n):
        page = f"<p>{PARAGRAPH}</p><div>Short</div>" * n
        start = time.process_time()
        assert main_text.extract(page).count(PARAGRAPH.strip()) == n
        return time.process_time() - start

    seconds(500)
    assert seconds(16000) < 10 * seconds(4000)


def test_cut_is_smallest():
    chance = np.random.default_rng(1)
    for _ in range(50):
        odds = chance.normal(size=7).round(2).tolist()
        edges = {(i, j): float(chance.integers(0, 3)) for i in range(7) for j in range(i) if chance.random() < 0.4}

        def cost(side, odds=odds, edges=edges):
            terminals = sum(max(o, 0) if not s else max(-o, 0) for o, s in zip(odds, side, strict=True))
            return terminals + sum(w for (i, j), w in edges.items() if side[i] != side[j])

        best = min(cost([bool(n >> i & 1) for i in range(7)]) for n in range(128))
        assert abs(cost(main_text.cut(odds, edges)) - best) < 1e-6


def test_archive_gives_every_page_back(spark, scratch):
    body = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(1, "http://www.b.org/x?q=1#f", body), (2, "http://a.b.org/ y\n", body), (3, None, None), (4, "", "short"), (5, "http://a.b.org/", "short")]
    pages += [(i, f"http://h{i % 7}.example.com/{i}", f"page {i}") for i in range(10, 4000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    web_archive.write_archive(frame, f"{scratch}/archive")
    got = {row["page_id"]: row for row in web_archive.read_captures(spark, f"{scratch}/archive", frame).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        row = got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert row["payload"] == (None if page_id == 1 else data)
    one = web_archive.read_captures(spark, f"{scratch}/archive", frame.where("page_id = 2000"))
    assert [row["payload"] for row in one.collect()] == [b"page 2000"]


def test_archive_takes_rows_without_id_or_address_and_repeated_rows(spark, scratch):
    body = "same text " * 200
    pages = [(7, None, body), (None, "http://a.org/", body), (None, None, None), (3, "http://a.org/", "x"), (3, "http://a.org/", "x"), (2**60 + 1, "", "y")]
    frame = spark.createDataFrame([(*page, "z") for page in pages], "page_id long, url string, html string, digest string")
    web_archive.write_archive(frame, f"{scratch}/odd")
    got = web_archive.read_captures(spark, f"{scratch}/odd", frame).select("page_id", "url", "payload_bytes", "record_type", "refers_to").collect()
    kinds = [("response", None), ("revisit", 7)] + [("response", None)] * 4
    assert Counter(map(tuple, got)) == Counter((i, url, len(html or ""), *kind) for (i, url, html), kind in zip(pages, kinds, strict=True))
    web_archive.write_archive(frame.limit(0), f"{scratch}/none")
    assert web_archive.read_captures(spark, f"{scratch}/none", frame.limit(0)).count() == 0


def test_archive_tells_addresses_apart_that_share_an_index_key(spark, scratch):
    urls = ["http://a.org/", "https://a.org/", "https://a.org/#top", "https://u@a.org/", "a.org/%20", "a.org/ ", "", "-", None]
    pages = [(page_id, url, f"{page_id} {url}") for page_id in (1, None) for url in urls]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(frame, f"{scratch}/schemes")
    got = web_archive.read_captures(spark, f"{scratch}/schemes", frame).select("page_id", "url", "payload").collect()
    assert Counter(map(tuple, got)) == Counter((page_id, url, html.encode()) for page_id, url, html in pages)


def test_neighbours_equal_brute_force(spark):
    chance = np.random.default_rng(2)
    points = chance.normal(size=(600, 16))
    rows = [(i, point.tolist()) for i, point in enumerate(points)]
    rows += [(i, points[3].tolist()) for i in range(600, 640)]  # one very common vector
    rows += [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [1.0]), (1100, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = {}
    for row in nearest.nearest_neighbours(frame, frame["vec_id"] % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    held = np.array([row[1] for row in rows[:640]])
    unit = held / np.linalg.norm(held, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 640, 50))
    right = 0
    for query, found in got.items():
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        right += len({v for v, _ in found} & set(np.lexsort((np.arange(640), -scores))[:5].tolist()))
        assert all(abs(scores[v] - s) < 1e-9 for v, s in found)
    assert right >= 0.9 * 5 * len(got)
    assert [v for v, _ in got[600]] == [3, 601, 602, 603, 604]
    assert nearest.nearest_neighbours(frame.limit(0), frame["vec_id"] >= 0).count() == 0


def test_neighbours_over_many_lists_and_blocks(spark, monkeypatch):
    """Clustered vectors in a dozen lists, with stored rows and queries dealt over several tasks each."""
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 150)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 40)
    fitted = []
    monkeypatch.setattr(nearest, "Lists", lambda *given, make=nearest.Lists: fitted.append(make(*given)) or fitted[-1])
    chance = np.random.default_rng(8)
    held = chance.normal(size=(30, 24))[chance.integers(0, 30, 4800)] + 0.5 * chance.normal(size=(4800, 24))
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(held.tolist())], "vec_id long, vector array<double>")
    got = {}
    for row in nearest.nearest_neighbours(frame, frame["vec_id"] % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append(row["vec_id"])
    assert len(fitted[0].centres) >= 10 > fitted[0].visits
    unit = held / np.linalg.norm(held, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 4800, 50))
    right = 0
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        assert len(set(found)) == 5
        right += len(set(found) & set(np.argsort(-scores)[:5].tolist()))
    assert right >= 0.9 * 5 * len(got)
