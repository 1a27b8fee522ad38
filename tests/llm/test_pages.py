"""Page text and archives of pages; all pages are made up for the test."""

import gzip
import hashlib
import io
import random

from healthsift.llm import page_text, warc

SCHEMA = "page_id long, url string, html string, host string, wrapper string, digest string"


def page(i, paragraphs):
    """A page without article markup, whose template repeats and whose last elements are never closed."""
    body = "".join(f"<p>Part {i}.{j} of\n the   story &amp; more <b>bold<br> words</b><ul><li>point {i}{j}</ul>" for j in range(paragraphs))
    return f"""<html><head><title>T</title><style>p{{}}</style><body><div id="top-bar" class="header">My site</div><div class="cookie-notice">Cookies</div>
      <div class="menu"><a href="/">Home</a> <a href="/n">News</a></div><div class="wrap"><div class="content"><h2>Story {i}</h2>{body}
      <p>Read more on our site</p></div><div class="sidebar"><p>popular {i}</p></div></div><div id="comments"><p>nice {i}</p></div>
      <form><label>Name {i}</label></form><script>var t = "</p>{i}";</script><p class="x">Copyright, all rights"""


def expected(i, paragraphs):
    return "\n\n".join([f"Story {i}", *(x for j in range(paragraphs) for x in (f"Part {i}.{j} of the story & more bold words", f"point {i}{j}"))])


def test_article_is_found_without_markup(spark):
    rows = [(i, f"https://Site.example/{i}", page(i, i % 4 + 1), "x", "x", "x") for i in range(12)] + [(50, None, None, None, None, None), (51, "odd", "", "", "", "")]
    got = {r["page_id"]: r for r in page_text.extract(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert {i: got[i]["text"] for i in range(12)} == {i: expected(i, i % 4 + 1) for i in range(12)}
    assert got[50]["text"] == got[51]["text"] == "" and got[50]["n_chars"] == 0 and len(got) == 14
    assert page_text.extract(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_a_common_opening_stay(spark):
    opening = "the same opening of every report " * 10
    rows = [(i, f"https://reports.example/{i}", f"<body><div class=text><p>{opening} number {i}</p></div>") for i in range(8)]
    got = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{opening} number {i}".replace("  ", " ") for i in range(8)}


def test_every_template_of_a_host_has_its_own_rule(spark):
    def html(i):
        text = f"<p>Text {i} of this page</p><p>and more {i}</p>"
        return f"<body><article>{text}</article>" if i < 5 else f"<body><div class=story>{text * 9}</div>" if i < 25 else f"<body><div class=note>{text}</div>"

    for hosts in (range(30), range(5, 30)):
        for url in ("https://site.example/", None):
            rows = [(i, url, html(i)) for i in hosts]
            got = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
            assert got == {i: "\n\n".join([f"Text {i} of this page", f"and more {i}"] * (9 if 5 <= i < 25 else 1)) for i in hosts}


def test_wrapper_has_optional_and_repeated_parts():
    make = lambda n, note: page_text.page_wrapper(f"<body><h1>{n}</h1>{'<p class=note>!</p>' * note}" + "<h2>a</h2><p>b</p>" * n)
    found = page_text.aligned(make(1, 0), make(3, 1))
    assert any(t.optional and t.path.endswith("p.note") for t in found) and any(t.repeated and t.parts for t in found)


def article_pages(n, body):
    return [(i, f"http://one.example/{i}", f"<html><body><nav>menu</nav>{body(i)}<footer>end</footer></body></html>", "x", "x", "x") for i in range(n)]


def test_an_article_with_comments_keeps_its_text(spark):
    pages = article_pages(8, lambda i: f'<article class="post has-comments"><p>text number {i}</p><div class="comments">hi</div></article><article class="comment">reader {i}</article>')
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert got == {i: f"text number {i}" for i in range(8)}


def test_template_text_inside_articles_goes(spark):
    pages = article_pages(8, lambda i: f'<article><div class="box">Read our terms</div><p>text number {i}, which differs</p></article>')
    got = {r.page_id: r.text for r in page_text.extract(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert got == {i: f"text number {i}, which differs" for i in range(8)}


def test_copies_of_a_page_keep_their_text(spark):
    pages = article_pages(8, lambda i: "<article><div class='box'>Read our terms</div><p>the same text on all pages</p></article>")
    got = {r.text for r in page_text.extract(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert got == {"Read our terms\n\nthe same text on all pages"}


def test_wrappers_of_mixed_blocks_stop_growing():
    def parts(pages):
        def page(k):
            order = random.Random(k).sample(range(60), 60)
            return page_text.page_wrapper("<body>" + "".join(f'<div class="b{chr(97 + i % 26)}{chr(97 + i // 26)}">text {k} {i}</div>' for i in order) + "</body>")
        wrapper = page_text._one_wrapper((("x", "k"), page(k)) for k in range(pages))
        return len(page_text._slots(wrapper["x", "k"]))
    assert parts(160) < 1.5 * parts(80)


def test_damaged_payloads_are_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(-5, "http://a/1", "kept text " * 30, "x", "x", "x"), (-4, "http://a/2", "kept text " * 30, "x", "x", "x"),
                                   (2, "http://a/3", "damaged text", "x", "x", "x")], SCHEMA)
    warc.write_pages(pages.coalesce(1), f"{tmp_path}/archive")
    [path] = [p for p in (tmp_path / "archive").glob("*.warc*")]
    raw = warc.opened(io.BytesIO(path.read_bytes()), path.name).read()
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "a.warc").write_bytes(raw.replace(b"damaged text", b"Damaged text"))
    got = {r.page_id: r for r in warc.archived_pages(spark, f"{tmp_path}/damaged").collect()}
    assert {i: r.intact for i, r in got.items()} == {-5: True, -4: None, 2: False} and got[-4].refers_to == -5
    assert got[2].payload_digest == hashlib.sha256(b"Damaged text").hexdigest()


def test_archive_round_trip(spark, tmp_path):
    same, short = "é same payload " * 20, "short"
    rows = [(3, "http://a/ b", same), (1, "http://a/1", same), (2, None, same), (4, "u", short), (5, "u", short), (6, "u", None), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]
    pages = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    warc.write_pages(pages, f"{tmp_path}/archive")
    got = {r["page_id"]: r for r in warc.archived_pages(spark, f"{tmp_path}/archive").collect()}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 1) if i in (2, 3) else ("response", None))
    full = spark.read.format("warc").load(f"{tmp_path}/archive").where("record_type = 'response'")
    assert {r["record_id"]: bytes(r["payload"]) for r in full.collect()} == {f"urn:page:{i}": (h or "").encode() for i, _, h in rows if i not in (2, 3)}
    warc.write_pages(pages.limit(0), f"{tmp_path}/empty")
    assert warc.archived_pages(spark, f"{tmp_path}/empty").count() == 0


def test_unwanted_payloads_are_not_read():
    class Watched(io.BytesIO):
        read_bytes = 0

        def read(self, n=-1):
            self.read_bytes += n
            return super().read(n)

    data = b"".join(warc.record(k, {"WARC-Record-ID": f"<urn:page:{i}>"}, b"x" * 1000) for i, k in enumerate(["response", "request", "response"]))
    source = Watched(data)
    assert [r[0] for r in warc.records(source, [("record_type", {"request"})])] == ["urn:page:1"] and source.read_bytes == 1000
    assert len(list(warc.records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(data)))))) == 3


def test_packed_records_are_skipped():
    parts = [warc.record("response", {"WARC-Record-ID": f"<urn:page:{i}>"}, random.Random(i).randbytes(50_000)) for i in range(5)]
    packed = b"".join(map(warc.member, parts))
    assert gzip.decompress(packed) == b"".join(parts)
    source = warc.opened(io.BytesIO(packed), "a.warc.gz")
    assert list(warc.records(source)) == list(warc.records(io.BytesIO(b"".join(parts))))
    raw = Counted(packed)
    assert len(list(warc.records(warc.opened(raw, "a.warc.gz"), payload=False))) == 5 and raw.taken < len(packed) / 2


class Counted(io.BytesIO):
    taken = 0

    def read(self, n=-1):
        data = super().read(n)
        self.taken += len(data)
        return data
