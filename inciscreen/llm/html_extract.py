"""Main text of web pages, told from boilerplate by what their host repeats.

Pages are parsed into blocks of text and the elements that hold them. The words of
a host's pages are put in one sequence and its suffixes are sorted by their first
eight words, so equal runs of words lie next to each other. Runs found on several
pages with different contents are covered; the others are unique. A host too large for
one sequence has its runs counted by hash over all its pages. The main text is
the article that holds most of the words in a page's articles, or without article
marks the element that holds most of its unique words; menus, notices and the like
are left out. Passages that articles share stay;
in pages without article marks, blocks that a good part of the host repeats go.
"""

from __future__ import annotations

import html as html_text
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inciscreen.llm.common import broadcast_small, slices
from inciscreen.llm.tokens import FACTOR, mix, word_hashes
from inciscreen.llm.url_filter import url_host
from inciscreen.settings import materialize, shuffled, spread

#: A run of words is long from this length on.
RUN_WORDS = 8
#: Pages of a host whose words are sorted together.
GROUP_PAGES = 400
#: An element holds the main text if this share of the unique words lies in it.
MAIN_SHARE = 0.6
#: A repeated block of an unmarked page is boilerplate if so many pages have it.
REPEATS = 3

#: A comment, a tag, a declaration or text. A quote opens a value only right after the equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*>|([^<]+|<)""", re.S)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]")
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = frozenset("script style textarea title noscript template iframe svg".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open element of the same row.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head header menu nav select".split())
#: Class names, ids and roles of boilerplate, compared whole: `has-sidebar` is none of them.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent disqus footer form header"
    " masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " ad-banner comment-list comment-section comments-area cookie-banner cookie-notice main-menu main-nav page-footer page-header related-posts share-buttons side-bar site-footer site-header site-nav social-links".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_NAMES = frozenset({"articlebody", "article", "main"})


class Page:
    """Blocks of a page's text outside boilerplate elements, and their elements."""

    def __init__(self, source: str):
        self.blocks: list[str] = []
        self.owners: list[int] = []
        self.parents, self.articles, self.skipped = [0], [False], [False]
        self._text: list[str] = []
        # open elements: name and number
        self._open: list[tuple[str, int]] = [("", 0)]
        self._count: Counter[str] = Counter()
        at, last_tag = 0, source.rfind(">")
        while found := _TOKEN.match(source, at) if at <= last_tag else None:
            at = found.end()
            closing, tag, names, text = found.groups()
            if text is not None:
                self._text.append(text)
            elif tag and closing:
                self._close(tag.lower())
            elif tag:
                at = self._start(tag.lower(), names, source, at)
        # no tag ends behind the last `>`
        self._text.append(source[at:])
        self._end_block()
        self._drop_boilerplate()

    def _drop_boilerplate(self) -> None:
        """Leave out the blocks of boilerplate elements. If these hold all articles of the
        page, such as a form around everything, those with an article aren't boilerplate."""
        order = range(1, len(self.parents))
        inside = list(self.skipped)
        for k in order:
            inside[k] = inside[k] or inside[self.parents[k]]
        if any(self.articles) and all(inside[k] for k in order if self.articles[k]):
            holds = list(self.articles)
            for k in reversed(order):
                holds[self.parents[k]] = holds[self.parents[k]] or holds[k]
            inside = [skipped and not held for skipped, held in zip(self.skipped, holds)]
            for k in order:
                inside[k] = inside[k] or inside[self.parents[k]]
        kept = [(block, owner) for block, owner in zip(self.blocks, self.owners) if not inside[owner]]
        self.blocks, self.owners = [b for b, _ in kept], [o for _, o in kept]

    def _end_block(self) -> None:
        text = " ".join(html_text.unescape("".join(self._text)).split())
        self._text = []
        if text:
            self.blocks.append(text)
            self.owners.append(self._open[-1][1])

    def _pop(self) -> None:
        self._count[self._open.pop()[0]] -= 1

    def _close(self, tag: str) -> None:
        # inline elements of their own, such as an advert's, end a block too
        own = any(number != self._open[k - 1][1] for k, (name, number) in enumerate(self._open) if k and name == tag) if tag in INLINE else True
        if own:
            self._end_block()
        if self._count[tag] > 0:
            while self._open[-1][0] != tag:
                self._pop()
            self._pop()

    def _start(self, tag: str, names: str, source: str, at: int) -> int:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE and tag != "br":
            self._end_block()
            for ended in {"p", *ENDS.get(tag, ())}:
                # an open element ends unless a wider one was opened inside it
                depth = len(self._open) - 1
                while depth and self._open[depth][0] in INLINE:
                    depth -= 1
                if depth and self._open[depth][0] == ended:
                    while len(self._open) > depth:
                        self._pop()
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            return end.end() if end else len(source)
        if tag in VOID or names.endswith("/"):
            return at
        words = {w for m in _NAMES.finditer(names) for w in (m[2] or m[3] or m[4] or "").lower().split()} if "=" in names else set()
        article = tag in ARTICLE_TAGS or bool(words & ARTICLE_NAMES)
        skipped = tag not in ("html", "body") and (tag in BOILERPLATE_TAGS or not article and bool(words & BOILERPLATE_NAMES))
        owner = self._open[-1][1]
        if skipped or tag not in INLINE and tag != "p":
            self._end_block()
            self.parents.append(owner)
            self.articles.append(article)
            self.skipped.append(skipped)
            owner = len(self.parents) - 1
        self._open.append((tag, owner))
        self._count[tag] += 1
        return at


def repeats(words: np.ndarray, pages: np.ndarray, contents: np.ndarray) -> np.ndarray:
    """On how many pages with different contents each word is part of the same long
    run. `pages` numbers the page of each word and `contents` tells contents apart."""
    count = len(words)
    seen = np.zeros(count, np.int64)
    starts = count - RUN_WORDS + 1
    if starts <= 0:
        return seen
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < RUN_WORDS:
        # ranks by the first 2 * step words, from the ranks by the first `step`
        after = np.concatenate([rank[step:] + 1, np.zeros(step, np.int64)])
        rank = np.unique(rank * (count + 1) + after, return_inverse=True)[1].astype(np.int64)
        step *= 2
    within = np.flatnonzero(pages[:starts] == pages[RUN_WORDS - 1 :])
    held = np.unique(rank[within] * (contents.max() + 1) + contents[pages[within]])
    number = np.bincount(held // (contents.max() + 1), minlength=count)
    return _cover(seen, within, number[rank[within]])


def _cover(seen: np.ndarray, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
    for k in range(RUN_WORDS):
        np.maximum.at(seen, starts + k, found)
    return seen


def run_hashes(words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each long run that lies within a page."""
    starts = max(len(words) - RUN_WORDS + 1, 0)
    total = np.zeros(starts, np.uint64)
    for k in range(RUN_WORDS):
        total = total * np.uint64(FACTOR) + words[k : k + starts]
    within = np.flatnonzero(pages[:starts] == pages[len(pages) - starts :])
    return within, mix(total[within]).view(np.int64)


def known_repeats(words: np.ndarray, pages: np.ndarray, runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The same as `repeats`, from the hashes of all runs that several pages of the host
    have and the number of these pages."""
    order = np.argsort(runs)
    starts, hashes = run_hashes(words, pages)
    at = np.minimum(np.searchsorted(runs, hashes, sorter=order), len(runs) - 1)
    found = np.where(runs[order][at] == hashes, counts[order][at], 1)
    return _cover(np.zeros(len(words), np.int64), starts, found)


def _main_element(parents: list[int], articles: list[bool], owners: np.ndarray, weights: np.ndarray) -> int:
    """Innermost element with most of the weight, widened to its outermost article."""
    held = np.bincount(owners, weights, len(parents))
    for k in range(len(parents) - 1, 0, -1):
        held[parents[k]] += held[k]
    chosen, best = 0, held[0]
    for k in range(1, len(parents)):
        if parents[k] == chosen and held[k] >= MAIN_SHARE * best and held[k] > 0:
            chosen = k
    outer = k = chosen
    while k:
        if articles[k]:
            outer = k
        k = parents[k]
    return outer


def main_texts(pages: list[tuple[list[str], list[int], list[int], list[bool]]], shared: tuple[np.ndarray, np.ndarray] | None = None) -> list[str]:
    """Main text of each parsed page (blocks, owners, parents, articles) of a host. If these
    are not all its pages, `shared` has the runs that several of them have and their counts."""
    blocks = [b for page in pages for b in page[0]]
    words, ends = word_hashes(pa.array([b.lower() for b in blocks], pa.string()))
    sizes = np.array([len(page[0]) for page in pages])
    page_of_block = np.repeat(np.arange(len(pages)), sizes)
    contents = np.unique([hash(tuple(page[0])) for page in pages], return_inverse=True)[1]
    page_of_word = np.repeat(page_of_block, np.diff(ends[: len(blocks) + 1]))
    seen = known_repeats(words, page_of_word, *shared) if shared else repeats(words, page_of_word, contents)
    sums = [np.concatenate([[0], np.cumsum(x)]) for x in (seen < 2, seen >= REPEATS)]
    lengths = np.diff(ends[: len(blocks) + 1])
    unique, common = (s[ends[1 : len(blocks) + 1]] - s[ends[: len(blocks)]] for s in sums)
    out, at = [], 0
    for texts, owners, parents, articles in pages:
        own = slice(at, at + len(texts))
        at += len(texts)
        if not texts:
            out.append("")
            continue
        marked = list(articles)
        for k in range(1, len(parents)):
            marked[k] = marked[k] or marked[parents[k]]
        in_article = np.array(marked)[owners]
        # an article may be copied from another page, so its words need not be unique
        choices = [in_article * (lengths[own] - common[own]), in_article * lengths[own], unique[own]]
        weights = next((w for w in choices if w.any()), np.maximum(lengths[own], 1))
        main = _main_element(parents, articles, np.array(owners), weights)
        inside = [k == main for k in range(len(parents))]
        for k in range(1, len(parents)):
            inside[k] = inside[k] or inside[parents[k]]
        keep_all = articles[main]
        boilerplate = (lengths[own] > 0) & (common[own] == lengths[own])
        out.append(" ".join(t for t, o, b in zip(texts, owners, boilerplate) if inside[o] and (keep_all or not b)))
    return out


PARSED = "page_id long, url string, host string, part int, blocks array<string>, owners array<int>, parents array<int>, articles array<boolean>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4):
        parsed = [Page(source or "") for source in batch.column(4).to_pylist()]
        columns = [
            pa.array([p.blocks for p in parsed], pa.list_(pa.string())),
            pa.array([p.owners for p in parsed], pa.list_(pa.int32())),
            pa.array([p.parents for p in parsed], pa.list_(pa.int32())),
            pa.array([p.articles for p in parsed], pa.list_(pa.bool_())),
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], [*batch.schema.names[:4], "blocks", "owners", "parents", "articles"])


def _needs_repeats(page: Page) -> bool:
    """Whether repeated runs can change the main text: not if a single article has all words that articles have."""
    outer = [0]
    for k in range(1, len(page.parents)):
        outer.append(outer[page.parents[k]] or (k if page.articles[k] else 0))
    holders = {outer[owner] for block, owner in zip(page.blocks, page.owners) if outer[owner] and _WORD.search(block)}
    return bool(page.blocks) and len(holders) != 1


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1):
        hosts = {host for host, source in zip(*(c.to_pylist() for c in batch.columns)) if _needs_repeats(Page(source or ""))}
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string())], ["open_host"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2):
        for host, part, source in zip(*(c.to_pylist() for c in batch.columns)):
            blocks = Page(source or "").blocks
            words = word_hashes(pa.array([b.lower() for b in blocks], pa.string()))[0]
            found = np.unique(run_hashes(words, np.zeros(len(words), np.int64))[1])
            content = xxhash.xxh64_intdigest("\0".join(blocks).encode("utf-8", "surrogatepass")) - (1 << 63)
            columns = [pa.array([x] * len(found), t) for x, t in ((host, pa.string()), (part, pa.int32()), (content, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], ["host", "part", "content", "run"])


def _shared_runs(placed: DataFrame, hosts: DataFrame) -> DataFrame | None:
    """(host, part, run, seen) of the runs that several pages of a split host have, for hosts
    whose main texts depend on them; None if there are none."""
    split = hosts.where("parts > 1").select("known_host")
    if split.isEmpty():
        return None
    pages = placed.join(broadcast_small(split), F.col("host") == F.col("known_host"))
    undecided = materialize(spread(pages.select("host", "html")).mapInArrow(_undecided, "open_host string").distinct())
    if undecided.isEmpty():
        return None
    pages = placed.join(broadcast_small(undecided), F.col("host") == F.col("open_host"))
    runs = materialize(spread(pages.select("host", "part", "html")).mapInArrow(_runs, "host string, part int, content long, run long"))
    seen = runs.select("host", "run", "content").distinct().groupBy("host", "run").agg(F.count("*").alias("seen")).where("seen > 1")
    return runs.select("host", "part", "run").distinct().join(shuffled(seen), ["host", "run"]).select("host", "part", "run", "seen")


def _extract(table: pa.Table, shared: pa.Table | None = None) -> pa.Table:
    parts = [table[k].to_pylist() for k in ("blocks", "owners", "parents", "articles")]
    known = (shared["run"].to_numpy(), shared["seen"].to_numpy()) if shared else None
    return pa.table({"page_id": table["page_id"], "url": table["url"], "text": pa.array(main_texts(list(zip(*parts)), known), pa.string())})


def extract(pages: DataFrame, group_pages: int = GROUP_PAGES) -> DataFrame:
    """Main text of each row of `pages` (columns page_id, url and html).

    Returns page_id, url and text: the blocks in page order, joined by one space,
    with character references decoded and white space folded. A null or empty html,
    or one without main text, gives an empty text; a null url or one without a host
    belongs to the host named by the empty string. Repeated rows are kept; other
    columns are ignored. Hosts with more than `group_pages` pages are split by page
    id, so no task holds a whole large host; runs are still counted over all its pages."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", url_host(pages["url"]).alias("host"), "html")
    hosts = materialize(rows.groupBy(F.col("host").alias("known_host")).agg(F.ceil(F.count("*") / group_pages).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("page_id", "url"), F.col("parts")).cast("int")
    placed = rows.join(broadcast_small(hosts), F.col("host") == F.col("known_host")).select("page_id", "url", "host", part.alias("part"), "html")
    groups = spread(placed).mapInArrow(_parse, PARSED).groupBy("host", "part")
    shared, columns = _shared_runs(placed, hosts), "page_id long, url string, text string"
    if shared is None:
        return groups.applyInArrow(lambda table: _extract(table), columns)
    return groups.cogroup(shared.groupBy("host", "part")).applyInArrow(lambda table, runs: _extract(table, runs), columns)
