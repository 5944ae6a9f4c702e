"""Page text, secrets and nearest vectors."""

import re
import zlib

import numpy as np

from quarry.llm import hamming_index, page_text, secret_scan

PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body><header><h2>Site</h2></header><nav><ul><li>Home</ul></nav>
<div class="cookie-notice"><div>We use</div> cookies</div><article><header><h1>Head &amp; line</h1></header><p>One <b>two<br>three</p>
<p class="ad">buy<p>Fo&#117;r &lt;x&gt;<ul><li>a<li>b</ul><aside>side</aside><form><input>q</form><script>if(a<b){"</p>"}</script>
<section class="comments"><article>c1</article></section><p>End</p></article><footer>&copy;</footer></body></html>"""
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def test_only_the_article_stays(spark):
    menu = "<div>Home About Contact our company and its friendly staff</div>"
    rows = [(i, f"http://h/{i}", f"{menu}<p>own{i} words{i} of{i} page{i}</p>") for i in range(5)]
    rows += [(7, None, None), (8, "x", ""), (9, "http://h/9", PAGE), (9, "http://h/9", PAGE)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found == {i: f"own{i} words{i} of{i} page{i}" for i in range(5)} | {
        7: "", 8: "", 9: "Head & line\nOne two three\nFour <x>\na\nb\nEnd"}
    assert page_text.extract_text(pages).count() == 9 and page_text.extract_text(pages.limit(0)).isEmpty()


def test_pages_with_more_boilerplate_than_text(spark):
    block = lambda name: "<div>" + " ".join(f"{name}w{k}" for k in range(9)) + "</div>"
    shared = "".join(block(f"menu{b}") for b in range(15))
    rows = [(i, f"http://h{i // 5}/{i}", shared + "".join(block(f"p{i}b{b}") for b in range(5))) for i in range(50)]
    copied = "".join(block(f"copy{b}") for b in range(20))
    rows += [(i, f"http://copies/{i}", f"{copied}<div>seen {i} times</div>") for i in range(50, 56)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert all("menu" not in r.text and r.text.count("\n") == 4 for r in found if r.page_id < 50)
    assert all(r.text.count("copy") == 180 for r in found if r.page_id >= 50)


def secrets(text):
    """Made-up credentials, found by scanning the whole text with each pattern."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_secrets_equal_a_full_scan(spark, chance, odd_docs):
    parts = ["password", "Token", "api_key", "apikey", '"', "'", " ", "=", ":", "abcd1234", "é", "AKIA", "ABCDEF0123456789",
             "0123456789abcdef" * 2, "\n", "secret", "-", "ſecret", "ghp_"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(0, 14))) for _ in range(3000)]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    for r in found.select("text", secret_scan.listed(found.secrets).alias("spans")).collect():
        assert r.spans == secrets(r.text)
    assert secret_scan.find_secrets(odd_docs).count() == odd_docs.count()


def test_keys_need_their_checksum(spark):
    body, digits = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5", ""  # made up for the test
    value = zlib.crc32(body.encode())
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = chr(secret_scan.BASE62[digit]) + digits
    docs = spark.createDataFrame([(f"é ghp_{body}{digits} ghp_{body}AAAAAA",)], "text string")
    assert [tuple(s) for s in secret_scan.find_secrets(docs).first().secrets] == [("github", 2, 42)]


def test_neighbours_against_brute_force(spark, data_root):
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    found = {}
    for r in hamming_index.nearest(vectors.where("vec_id % 100 = 0"), vectors).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    rows = vectors.select("vec_id", "embedding").collect()
    ids, table = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    hit = 0
    for q, near in found.items():
        score = np.sqrt(((table - table[ids == q][0]) ** 2).sum(1))
        hit += len(set([i for i in ids[np.lexsort((ids, score))] if i != q][:10]) & set(near))
        assert all(abs(score[ids == v][0] - s) < 1e-12 for v, s in near.items())
    assert hit >= 0.9 * 10 * len(found) and len(found) == vectors.where("vec_id % 100 = 0").count()


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0, 1.0]),
            (None, [1.0, 0.0]), (7, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = hamming_index.nearest(vectors.where("vec_id = 0"), vectors).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0), (0, 2, 6, 1.0)]
    assert hamming_index.nearest(vectors, vectors.limit(0)).isEmpty()


def test_articles_keep_their_text_whatever_their_classes():
    text = "<p>First.</p><div class='comment-list'>Nice!</div><p class=\"x\"\">Read <span class=\"alert\">this</span> too.</p>"
    for page in (f"<article class='post category-social'>{text}</article>", f"<main><div class='entry comments-open'>{text}</div></main>",
                 f"<body class='has-sidebar'><div class='site-footer'>Us</div><article id='comments'>{text}</article></body>"):
        assert page_text.read_page(page) == (["First.", "Read this too."], True)


def test_pages_keep_columns_named_like_steps(spark):
    pages = spark.createDataFrame([("http://a/", "<main>Text</main>", 1, "x", 2), ("http://b/", "<p>Open</p>", 3, None, 4)],
                                  "url string, html string, blocks int, declared string, host int")
    assert sorted(tuple(r) for r in page_text.extract_text(pages).collect()) == [
        ("http://a/", 1, "x", 2, "Text"), ("http://b/", 3, None, 4, "Open")]
