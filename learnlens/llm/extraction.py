"""The main text of web pages, by page structure and by comparison with the nearest pages.

Pages are sorted by host and URL path, so that each stands next to the pages of its
host with the most similar addresses. Elements that mark menus, headers, footers,
sidebars, notices, adverts, forms, comments and code are left out. If a page marks
its article, that is its main text. If not, its lines are aligned (longest common
subsequence) with the nearest page with another text on either side; a host's first and last
pages take the nearest two. Lines shared with both come from the host's template and go,
however much of the page they are, while one revision of the page takes nothing away. A
neighbour that shares no line says nothing about the template. Inside a marked article
nothing is compared, because articles rightly share passages.

Neighbours are looked for within a partition of the sorted pages. A page that is alone there
with its host, which can happen where one partition ends and the next begins, loses nothing.

Texts have one line per block, with single spaces. Null pages and pages without text
give an empty text. Pages with a null URL count as one host. Repeated rows are copies.
Broken markup is read as browsers do: paragraphs end where the next block begins.
An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never main text.
LEFT_OUT = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea".split())
#: Words in class, id or role that mark such content.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu nav navbar navigation newsletter notice notices pagination popup promo related replies reply search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words for parts of a page. Inside an article, a name marks such content only if it has no other words: "share-buttons", not "share-price".
PARTS = frozenset(
    "area articles bar block box button buttons container content form group icon icons inner item items links list module outer panel posts row "
    "section slot stories title unit wrap wrapper".split())
#: Elements that the start of another block ends.
OPEN_ENDED = frozenset(["p"])
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}


def is_left_out(attrs: list[tuple[str, str | None]], in_article: bool = False) -> bool:
    """Whether an element's class, id or role marks it. Names such as "has-sidebar" describe what is around it."""
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words & LEFT_OUT_NAMES and not re.match("(has|no|with|without)[-_]", name) and not (in_article and words - LEFT_OUT_NAMES - PARTS):
            return True
    return False


class _Page(HTMLParser):
    """Collects ``lines`` as (text, whether inside the marked article)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.open: list[str] = []
        self.times_open: Counter = Counter()
        self.blocks: list[int] = []  # depths of the open elements that are blocks
        self.text: list[str] = []
        self.left_out: int | None = None  # depth of the outermost element that is left out
        self.by_name = False  # left out for its class, id or role
        self.article: int | None = None

    def end_line(self):
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append((line, self.article is not None))

    def close_from(self, depth: int):
        self.times_open.subtract(self.open[depth:])
        del self.open[depth:]
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()
        if self.left_out is not None and depth <= self.left_out:
            self.left_out = None
        if self.article is not None and depth <= self.article:
            self.article = None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            if self.blocks and self.open[self.blocks[-1]] in SIBLINGS.get(tag, set()) | OPEN_ENDED:
                self.close_from(self.blocks[-1])
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.open.append(tag)
        self.times_open[tag] += 1
        if self.left_out is not None:
            # The page's wrapper may carry a name such as "banner-layout".
            if self.by_name and tag in ("article", "main") and not any(inside for _, inside in self.lines) and not is_left_out(attrs):
                self.left_out, self.article = None, len(self.open) - 1
            return
        marks_article = tag in ("article", "main") or ("role", "main") in attrs
        if tag not in ("html", "body") and (tag in LEFT_OUT or is_left_out(attrs, self.article is not None)):
            self.left_out, self.by_name = len(self.open) - 1, tag not in LEFT_OUT
        elif marks_article and self.article is None:
            self.article = len(self.open) - 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        if self.times_open[tag]:
            depth = len(self.open) - 1
            while self.open[depth] != tag:
                depth -= 1
            self.close_from(depth)

    def handle_data(self, data):
        if self.left_out is None:
            self.text.append(data)


def page_lines(html: str) -> list[tuple[str, bool]]:
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    return page.lines


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Places in ``lines`` on a longest common subsequence with ``others``.

    Each line of ``others`` has one integer, with a bit for each of ``lines``: the bit is 0
    where the subsequence up to there is longer than without that line. One addition works
    out a whole row, so pages of many thousand lines take little time and memory."""
    common = set(lines) & set(others)
    a, b = [i for i, x in enumerate(lines) if x in common], [x for x in others if x in common]
    places = dict.fromkeys(common, 0)
    for bit, i in enumerate(a):
        places[lines[i]] |= 1 << bit
    everything = (1 << len(a)) - 1
    rows = [everything]
    for x in b:
        held = rows[-1] & places[x]
        rows.append((rows[-1] + held | rows[-1] - held) & everything)
    i, j = len(a), len(b)
    shared = set()
    while i and j:
        if rows[j] >> i - 1 & 1:
            i -= 1
        elif not rows[j - 1] >> i - 1 & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(a[i])
    return shared


def main_text(lines: list[tuple[str, bool]], neighbours: list[list[tuple[str, bool]]]) -> str:
    if any(inside for _, inside in lines):
        return "\n".join(text for text, inside in lines if inside)
    texts = [text for text, _ in lines]
    shared = [s for s in (shared_lines(texts, [text for text, _ in n]) for n in neighbours) if s]
    template = set.intersection(*shared) if shared else set()
    return "\n".join(x for i, x in enumerate(texts) if i not in template)


def _extract(batches):
    """Each run of copies against the runs next to it, of which a host's first and last have both on one side."""
    out: list[tuple] = []
    host = None
    runs: list[tuple[list, list]] = []  # the host's latest three: lines, and page_id and url of the copies still to be given out

    def finish(some):
        for run in some:
            if run[1]:
                text = main_text(run[0], [other[0] for other in runs if other is not run])
                out.extend((*page, text) for page in run[1])
                run[1].clear()

    def full_batches(least):
        while len(out) >= least:
            yield _rows(out[:200])
            del out[:200]

    for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
        for page_id, url, page_host, html in zip(*(c.to_pylist() for c in batch.columns)):
            page = page_lines(html or "")
            if not page:
                out.append((page_id, url, ""))
                continue
            if page_host != host:
                finish(runs)
                host, runs[:] = page_host, []
            if not runs or page != runs[-1][0]:
                runs[:] = [*runs[-2:], (page, [])]
                if len(runs) == 3:
                    finish(runs[:2])
            runs[-1][1].append((page_id, url))
        yield from full_batches(200)
    finish(runs)
    yield from full_batches(1)


def _rows(out: list[tuple]) -> pa.RecordBatch:
    ids, urls, texts = zip(*out)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url and its main text."""
    part = lambda n: F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)", n), F.lit(""))
    keyed = pages.select("page_id", "url", part(1).alias("host"), part(2).alias("path"), "html")
    return keyed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id") \
        .select("page_id", "url", "host", "html").mapInArrow(_extract, "page_id long, url string, text string")
