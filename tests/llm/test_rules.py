import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnlens.llm import secrets
from learnlens.llm.extraction import extract_main_text, page_lines, shared_lines
from learnlens.llm.line_frequency import clean_documents, judge_documents
from learnlens.llm.secrets import find_secrets, span_list
from learnlens.llm.sharding import find_splitters, write_shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_base_statistics(spark, make_docs):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30, "é ñ\x0bü # * $ | <b>\n\n# x\n# x\n # x", "one\x85two three",
             *["".join(rng.choice("ab cd \n#") for _ in range(rng.randint(1, 400))) for _ in range(60)],
             *[" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(60)]]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    got = judge_documents(make_docs([*rows, rows[5]])).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == statistics(texts[r.doc_id]), texts[r.doc_id]


def test_frequent_lines_go_and_depleted_documents_with_them(spark, make_docs):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(25))
    notices = ["Please accept the terms of this site before you read on", "All rights to these texts belong to those who wrote them",
               "Subscribe now and receive our best stories every single week"]
    rows = [(i, f"{own(i)}\n  {(notices * 2)[i % 3].upper() if i % 2 else notices[i % 3]}", "a") for i in range(90)]
    rows += [(100 + i, "\n".join(notices) + f"\nx{i} y z", "a") for i in range(3)]
    rows += [(110 + i, f"{own(110 + i)}\n{notices[0]}", "b") for i in range(5)]  # too few to be frequent there
    rows += [(200 + i, own(999), "a") for i in range(200)]  # copies are one text
    rows += [(None, own(7000), None)]
    docs = make_docs(rows)
    verdicts = judge_documents(docs).collect()
    assert not any(r.base_failed for r in verdicts) and {r.doc_id for r in verdicts if not r.kept} == {100, 101, 102}
    left = {r.doc_id: r.text for r in clean_documents(docs).collect()}
    assert left[0] == rows[0][1]  # the first document with a notice keeps it
    assert left[3] == own(3) and left[110] == rows[93][1] and left[250] == own(999) and left[None] == own(7000)
    assert clean_documents(docs).columns == docs.columns
    assert clean_documents(make_docs([])).count() == 0


def test_frequent_lines_of_a_large_host_go(spark, make_docs):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(25))
    notice = "Please accept the terms of this site before you read on"
    rows = [(i, own(i) + (f"\n{notice}" if i % 20 == 0 else ""), "a") for i in range(600)]
    left = {r.doc_id: r.text for r in clean_documents(make_docs(rows)).collect()}
    assert left == {i: rows[0][1] if i == 0 else own(i) for i in range(600)}


def test_shards_are_even_sorted_and_whole(spark, make_docs, tmp_path):
    rng = random.Random(2)
    rows = [(i, "t" * rng.randint(0, 300) + str(i), "a") for i in range(3000)]
    rows += [(5000 + i, "a copy", "a") for i in range(40)] + [(6000, None, None), (6001, "", None), (None, "é", None), (7, rows[7][1], "a")]
    got = write_shards(make_docs(rows), str(tmp_path / "shards")).collect()
    assert sorted(zlib.crc32((r.text or "").encode()) for r in got) == sorted(zlib.crc32((t or "").encode()) for _, t, _ in rows)
    bytes_, slots = Counter(), {}
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        bytes_[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(bytes_) == set(range(8)) and max(bytes_.values()) - min(bytes_.values()) < 1500
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in got if r.text == "a copy"}) == 1
    assert write_shards(make_docs([]), str(tmp_path / "none")).count() == 0


def test_group_of_copies_larger_than_a_shard_is_cut(spark, make_docs, tmp_path):
    got = write_shards(make_docs([(i, "the same" * 10, "a") for i in range(800)]), str(tmp_path / "shards"))
    assert sorted(r["count"] for r in got.groupBy("shard").count().collect()) == [100] * 8


def test_groups_of_copies_stay_whole(spark, make_docs, tmp_path):
    """Each of 400 texts has as many copies as fill a fiftieth of a shard."""
    rows = [(i, f"text {i % 400:03}" * 20, "a") for i in range(8000)]
    got = write_shards(make_docs(rows), str(tmp_path / "shards")).groupBy("text").agg({"shard": "min", "*": "count"}).collect()
    assert len(got) == 400
    got = spark.read.parquet(str(tmp_path / "shards")).groupBy("doc.text").agg(F.countDistinct("shard").alias("shards")).collect()
    assert len(got) == 400 and all(r.shards == 1 for r in got)


def test_splitters_within_tolerance(spark):
    rng = random.Random(3)
    sizes = [(min(int(rng.expovariate(1) * 2**58), 2**62 - 1), rng.randint(1, 1000)) for _ in range(5000)]
    splitters = find_splitters(spark.createDataFrame(sizes, "sort_key long, size long"), 5, tolerance=0.01)
    total = sum(s for _, s in sizes)
    for i, splitter in enumerate(splitters):
        assert abs(sum(s for k, s in sizes if k < splitter) - total * (i + 1) / 5) <= 0.01 * total / 5


# Made-up credentials in the forms that the scan looks for, and near misses.
SECRET_TEXTS = [
    "password = hunter2024 and PASSWD:'abc' token=\"abcdef\"", "é api_key: é apikey:a.b/c+d=e-f_ api__key=zzzzzzzz", "AKIA" + "A1B2" * 4 + " AKIA" + "A" * 15,
    "0123456789abcdef01234567 0123456789abcdef0123456 ABCDEF" + "abcdef0123" * 3, "password = token = abcdefgh", "secret=" + "0f" * 20, None, "",
    "tokenpassword=abcdefgh secret : secret=abcdef", "xAKIA" + "Z" * 16 + "AKIA" + "Z" * 16,
]


def test_known_secrets(spark, make_docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = find_secrets(make_docs([(i, t, None) for i, t in enumerate(SECRET_TEXTS)]))
    got = {r[0]: r[1] for r in found.select("doc_id", span_list(found["known"])).collect()}
    for i, text in enumerate(SECRET_TEXTS):
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert got[i] == ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans)), text


def test_random_tokens_are_found_and_ordinary_ones_are_not(spark, make_docs):
    """Made-up tokens: random characters in several alphabets against long names with numbers."""
    rng = random.Random(4)
    words = "page section chapter image figure table north south winter summer report final draft version update".split()
    alphabets = [secrets.BASE64[:62], secrets.BASE64[26:62], secrets.BASE64[:26] + "234567"]
    make = lambda n, letters: "".join(rng.choice(letters) for _ in range(n - 2)) + "7" + letters[3]
    random_ = [make(rng.choice([32, 40, 64]), rng.choice(alphabets)) for _ in range(200)]
    ordinary = ["_".join(rng.choice(words) for _ in range(rng.randint(5, 9))) + str(rng.randint(1, 9)) for _ in range(600)]
    rows = [(i, f"see {t} there", "a") for i, t in enumerate(random_ + ordinary)]
    found = {r.doc_id for r in find_secrets(make_docs(rows)).where("size(random) = 1").collect()}
    assert len([i for i in found if i < 200]) >= 180
    assert len([i for i in found if i >= 200]) <= 60


def test_ordinary_name_among_many_random_tokens(spark, make_docs):
    """Made-up tokens: one long name in a class of lengths that random characters fill."""
    rng = random.Random(5)
    tokens = ["".join(rng.choice(secrets.BASE64[:62]) for _ in range(46)) + "a7" for _ in range(300)]
    rows = [(i, t, "a") for i, t in enumerate(["international-conference-on-machine-learning-2024", *tokens])]
    found = {r.doc_id for r in find_secrets(make_docs(rows)).where("size(random) = 1").collect()}
    assert 0 not in found and len(found) >= 270


def test_long_text_with_many_secrets(spark, make_docs):
    """Made-up credentials and random tokens, some of them overlapping, many thousand times in one text."""
    rng = random.Random(7)
    token = lambda: "".join(rng.choice(secrets.BASE64[:62]) for _ in range(46)) + "a7"
    parts = [f"token={token()}" if i % 3 == 0 else f"é {token()} " if i % 3 == 1 else f" {rng.getrandbits(128):032x} " for i in range(60000)]
    text = "".join(parts)
    row = find_secrets(make_docs([(1, text, "a")])).collect()[0]
    assign = re.compile(r"token=[A-Za-z0-9+/_.=-]+")
    spans = [(m.start(), m.end()) for m in assign.finditer(text)]
    assert [(s.start, s.end) for s in row.known if s.kind == "assign"] == spans
    free = [m.span() for m in re.finditer("(?<![A-Za-z0-9=])[A-Za-z0-9]{48}(?![A-Za-z0-9])", text)]
    found = {(s.start, s.end) for s in row.random}
    assert found <= set(free) and len(found) >= 0.9 * len(free)


def test_secret_scan_of_nothing(spark, make_docs):
    assert find_secrets(make_docs([])).count() == 0


ARTICLE = """<html><head><title>T</title><style>p{}</style><script>var a="</p><article>no</article>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li>Home<li>More</ul></nav><div class="cookie-notice">Accept<div>all</div></div>
<article><h1>Title &amp; more</h1><!-- <p>hidden</p> --><p><b>One&nbsp;two
  three.<br>four<p>Five <i>s</i>ix</p><div class="ad-slot"><p>Buy</p></div><form>Name<input></form><ul><li>a<li>b</ul>tail
<section id="comments"><article>I agree</article></section></article><aside>Side</aside><footer>&copy; x</footer></body></html>"""


def test_marked_article():
    assert [t for t, inside in page_lines(ARTICLE) if inside] == ["Title & more", "One two three. four", "Five six", "a", "b", "tail"]


def test_article_text_with_names_like_page_parts_stays():
    page = "<article><div class='share-price'>up</div><p id='related-work'>b</p><div class='share-buttons'>c</div><div class='search'>d</div></article>"
    assert page_lines(page) == [("up", True), ("b", True)]


def test_page_with_many_unmatched_tags():
    page = "<div>" * 30000 + "</i>" * 60000 + "text" + "<b>" * 30000 + "<p>x</p>" * 30000
    assert [t for t, _ in page_lines(page)] == ["text", *"x" * 30000]


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("just text &lt;b&gt;", "just text <b>"), ("<p>a<p>b", "a\nb"), ("<nav>x", ""), ("<div>a</span></div>b", "a\nb"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"), ("<p class=notice>x<p>y", "y"), ("<script>if (a<b) {}", ""), ("a &#x41; &#66; &euro;", "a A B €"),
    ("<div class='banner-page'><main><p>in</p></main></div>", "in"),
])
def test_odd_pages(spark, html, text):
    page = spark.createDataFrame([(1, None, html, "x")], "page_id long, url string, html string, text string")
    assert extract_main_text(page).collect() == [(1, None, text)]


def test_template_lines_without_marks_go(spark):
    page = lambda i: f"<div>Welcome to our site</div><p>Text {i} of its own</p><p>And more text {i} with words</p><div>All rights</div>"
    rows = [(i, f"http://h{i % 2}.example/a/{i // 2}?q={i}", page(i)) for i in range(20)]
    rows += [(30, "http://one.example/", page(30)), (31, "http://copy.example/1", page(31)), (32, "http://copy.example/2", page(31))]
    got = {r.page_id: r.text.split("\n") for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert got[i] == [f"Text {i} of its own", f"And more text {i} with words"]
    assert len(got[30]) == len(got[31]) == len(got[32]) == 4  # no neighbour, and copies of each other
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_large_template_goes_from_short_articles_and_copies(spark):
    template = "".join(f"<div>Line {i} of a long template</div>" for i in range(20))
    texts = ["One", "Two", "Two", "Two", "Three", "Four<p>Kept", "Four<p>Kept<p>Revised", "Five", "Six<p>Kept", "Six<p>Kept<p>Revised"]
    rows = [(i, f"http://h.example/{i // 2}?q={i}", f"{template}<p>{t}</p>") for i, t in enumerate(texts)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in sorted(got)] == [t.replace("<p>", "\n") for t in texts]


def test_longest_common_subsequence():
    assert shared_lines(list("abcbdab"), list("bdcaba")) in ({1, 2, 3, 5}, {1, 4, 5, 6}, {1, 2, 5, 6})
    assert shared_lines(["a"], []) == set() and len(shared_lines(list("xaxb"), list("ab"))) == 2
