"""The main text of web pages, from their markup and from suffix arrays over the pages of a host.

Every page is compared with the rest of its host: menus, notices and footers
repeat over its pages, articles do not.  Pages of one host are read in groups as
streams of words, and a suffix array over each group tells on how many of its
pages each run of words occurs.  Groups are dealt by hashes of the pages, so a host
with many pages is spread over many tasks, and each suffix array covers a bounded
number of pages.

Most pages mark their article.  Of that text, markup declares some to be something
else, a menu, an advert or a form, say.  What it doesn't declare, such as a notice
below each story, is found by its runs: they are on most pages of the host.  Phrases
and passages that several articles share are on fewer and stay.

On other pages everything may be boilerplate.  There Spark adds the numbers of all
groups up over the host, and blocks that consist mostly of runs found on several
pages are taken out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from logweave.llm.steps import BROADCAST_ROWS, in_batches, saved, sent_if_few

#: Pages of one host that share a suffix array, and words in them at most.
PAGES_TOGETHER = 64
WORDS_TOGETHER = 200_000
#: A run of so many words on so many pages of a host is boilerplate.
RUN_WORDS = 8
RUN_PAGES = 3
#: A shorter block is a run of its own from so many words on.
BLOCK_WORDS = 4
#: Fewer articles don't tell a notice from a phrase that most of them happen to use.
NOTICE_PAGES = 5

#: Where markup begins: a comment, a declaration or instruction, or a tag's name.
_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_QUOTE_OR_END = re.compile(r"[>\"']")
_NAMES = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACES = re.compile(r"\s+")
#: Elements whose content is no text; it ends at their end tag only.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
_CHROME = {
    "nav", "footer", "aside", "form", "head", "header", "menu", "dialog", "button", "select", "svg", "canvas", "object",
    "audio", "video", "fieldset", "datalist", "math",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
#: An open element of the second kind ends where one of the first begins, unless one of the third lies between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
}
#: Words that, as whole names of classes, ids and roles, declare something other than the article.
_DECLARED = {
    "ad", "ads", "advert", "adverts", "advertisement", "adsense", "banner", "breadcrumb", "breadcrumbs",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "header", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "privacy",
    "promo", "recommended", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
_COMMENTS = {"comment", "comments", "disqus", "replies", "reply", "respond"}
#: Words that say where something stands or what holds it; such a name may be joined from them and those above.
_PLACES = {
    "area", "bar", "block", "bottom", "box", "container", "inner", "item", "left", "links", "list", "main", "outer",
    "panel", "right", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
}
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=\s|=|$)", re.I)


class _Open(NamedTuple):
    """How many open elements there are of each kind."""

    article: int = 0
    #: Declared to be something else, outside of an article or inside.
    outside: int = 0
    inside: int = 0
    comments: int = 0


def _declares(attributes: str, in_article: bool) -> str | None:
    """The kind that an element's names declare it to be, if any."""
    if "=" not in attributes and "hidden" not in attributes.lower():
        return None
    other = "inside" if in_article else "outside"
    if _HIDDEN.search(attributes):
        return other
    for kind, *values in _NAMES.findall(attributes):
        # Sections of an article have ids after their topics.
        if in_article and kind.lower() == "id":
            continue
        for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(values)).lower().split():
            words = set(re.split(r"[-_]+", name)) - {""}
            if words & _COMMENTS and words <= _COMMENTS | _PLACES:
                return "comments"
            if words & _DECLARED and words <= _DECLARED | _PLACES and not (in_article and words == {"header"}):
                return other
    return None


class _Tags:
    """Finds the ends of a page's tags in time linear in its length."""

    def __init__(self, page: str):
        self.page = page
        #: Whether quoted values may hold ``>``; not after a quote that makes a tag endless.
        self.quotes = True

    def end(self, at: int) -> int:
        """The place of the ``>`` that ends the tag around ``at``, or -1."""
        place = at
        while self.quotes:
            found = _QUOTE_OR_END.search(self.page, place)
            if found and found[0] == ">":
                return found.start()
            place = self.page.find(found[0], found.end()) + 1 if found else 0
            self.quotes = place > 0
        return self.page.find(">", at)


def page_blocks(page: str) -> tuple[bool, list[str]]:
    """Whether a page marks an article, and the text blocks of the article, or else all that can be main text."""
    blocks: list[tuple[str, _Open]] = []
    parts: list[str] = []
    stack: list[tuple[str, str | None]] = []
    names: Counter[str] = Counter()
    now, tags, at = _Open(), _Tags(page), 0

    def flush() -> None:
        text = "".join(parts)
        parts.clear()
        if text and (text := _SPACES.sub(" ", html.unescape(text)).strip()):
            blocks.append((text, now))

    def count(kind: str, change: int) -> None:
        nonlocal now
        now = now._replace(**{kind: getattr(now, kind) + change})

    def close(depth: int) -> None:
        while len(stack) > depth:
            name, kind = stack.pop()
            names[name] -= 1
            if kind:
                flush()
                count(kind, -1)

    def close_open(ends: set[str], stops: set[str] | None) -> None:
        """Close the nearest element in ``ends``, unless one in ``stops`` (or any block) holds the place."""
        if any(names[name] for name in ends):
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] in ends:
                    return close(depth)
                if stack[depth][0] in stops if stops is not None else stack[depth][0] not in _INLINE:
                    return None

    while found := _MARKUP.search(page, at):
        parts.append(page[at : found.start()])
        if found[1]:
            end = page.find("-->", found.end())
            at = end + 3 if end >= 0 else len(page)
            continue
        end = page.find(">", found.end()) if found[2] else tags.end(found.end())
        if end < 0:
            # No tag ends any more, so the rest is text.
            at = found.start()
            break
        at = end + 1
        if found[2]:
            continue
        name, attributes = found[4].lower(), page[found.end() : end]
        if name not in _INLINE:
            flush()
        if found[3]:
            if names[name]:
                close(max(i for i, s in enumerate(stack) if s[0] == name))
            continue
        if name in _RAW:
            end_tag = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end_tag.end() if end_tag else len(page)
            continue
        if name not in _INLINE and name != "br":
            close_open({"p"}, None)
            if name in _CLOSES:
                close_open(*_CLOSES[name])
        if name in _VOID or attributes.endswith("/"):
            continue
        in_article = now.article > 0
        kind = None if name in ("html", "body") else _declares(attributes, in_article)
        if not kind and name in _CHROME and not (name == "header" and in_article):
            kind = "inside" if in_article else "outside"
        if not kind and name in ("article", "main"):
            kind = "article"
        if kind and name in _INLINE:
            flush()
        stack.append((name, kind))
        names[name] += 1
        if kind:
            count(kind, 1)
    parts.append(page[at:])
    flush()
    own = [(text, o) for text, o in blocks if o.article and not o.inside and not o.comments]
    # An element that holds the only article can't be something else.
    if article := [text for text, o in own if not o.outside] or [text for text, _ in own]:
        return True, article
    return False, [text for text, o in blocks if not (o.outside or o.inside or o.comments)]


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes by their first ``RUN_WORDS`` words, and their ranks, by doubling."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while reach < RUN_WORDS:
        after = np.full(len(rank), -1, np.int64)
        after[:-reach] = rank[reach:]
        rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        reach *= 2
    return np.argsort(rank, kind="stable"), rank


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Runs:
    """The runs of ``RUN_WORDS`` words in some blocks of one host.

    ``starts`` has where a run may start: none reaches from one block into the
    next, but a shorter block is a run together with its end.  ``chosen`` are
    those of them that stand for their block: of any ``RUN_WORDS`` neighbours the
    one with the least hash, and the first and last.  They cover the whole block,
    and long equal stretches have the same ones wherever they stand.
    """

    def __init__(self, blocks: list[str], host: str):
        codes: list[int] = []
        sizes = []
        for text in blocks:
            before = len(codes)
            codes.extend(map(crc32, text.encode().split(b" ")))
            sizes.append(len(codes) - before)
            codes.extend([-1] * RUN_WORDS)
        self.words = np.array(codes, np.int64)
        self.sizes = np.array(sizes, np.int64)
        self.block = np.repeat(np.arange(len(sizes)), self.sizes + RUN_WORDS)
        size = self.sizes[self.block]
        inside = np.arange(len(codes)) - (np.cumsum(self.sizes + RUN_WORDS) - self.sizes - RUN_WORDS)[self.block]
        last = np.maximum(size - RUN_WORDS, 0)
        may = (size >= BLOCK_WORDS) & (inside <= last)
        self.starts = np.flatnonzero(may)
        own = _mixed(self.words.astype(np.uint64) + np.uint64(crc32(host.encode()) << 32))
        reach = 1
        while reach < RUN_WORDS:
            own = _mixed(own * np.uint64(0x9E3779B97F4A7C15) + np.roll(own, -reach))
            reach *= 2
        chosen = may & ((inside == 0) | (inside == last))
        full = np.flatnonzero(may & (inside + RUN_WORDS - 1 <= last))
        if len(full):
            near = np.lib.stride_tricks.sliding_window_view(own, RUN_WORDS)[full]
            chosen[full + near.argmin(1)] = True
        self.chosen = np.flatnonzero(chosen)
        self.hashes = own.view(np.int64)[self.chosen]

    def covered(self, found: np.ndarray) -> np.ndarray:
        """How many words of each block lie in those chosen runs that ``found`` marks."""
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, self.chosen[found], 1)
        np.add.at(change, self.chosen[found] + RUN_WORDS, -1)
        words = (np.cumsum(change)[:-1] > 0) & (self.words >= 0)
        return np.bincount(self.block[words], minlength=len(self.sizes))


def run_counts(pages: list[list[str]], host: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen runs of a group of pages: hash, number of pages, and which page if all of these are equal, else -1."""
    runs = Runs([text for blocks in pages for text in blocks], host)
    if not len(runs.starts):
        return (np.zeros(0, np.int64),) * 3
    page = np.repeat(np.arange(len(pages)), [len(blocks) for blocks in pages])[runs.block]
    content = np.array([crc32("\n".join(blocks).encode()) for blocks in pages], np.int64)
    rank = suffix_array(runs.words)[1]
    # Suffixes of one rank begin with the same run; count the pages they lie on.
    own = np.unique(rank[runs.starts] * len(pages) + page[runs.starts])
    ranks, first, count = np.unique(own // len(pages), return_index=True, return_counts=True)
    contents = content[own % len(pages)]
    least, most = np.minimum.reduceat(contents, first), np.maximum.reduceat(contents, first)
    chosen, at = np.unique(rank[runs.chosen], return_index=True)
    place = np.searchsorted(ranks, chosen)
    return runs.hashes[at], count[place], np.where(least == most, least, -1)[place]


def without_notices(blocks: list[str], host: str, repeated: np.ndarray) -> list[str]:
    """The blocks of a marked article but those that consist mostly of ``repeated`` runs.

    An article that would lose most of its words is one of many versions of the
    same text, and stays as it is.
    """
    runs = Runs(blocks, host)
    goes = 2 * runs.covered(np.isin(runs.hashes, repeated)) > runs.sizes
    if 2 * runs.sizes[goes].sum() > runs.sizes.sum():
        return blocks
    return [text for text, g in zip(blocks, goes.tolist(), strict=True) if not g]


def _unrepeated(pages: list[list[str]], host: str, repeated: np.ndarray) -> list[str]:
    """The text of each page, given its blocks and the host's repeated runs."""
    runs = Runs([text for blocks in pages for text in blocks], host)
    # A block goes as a whole, and only if most of it is repeated.
    goes = (2 * runs.covered(np.isin(runs.hashes, repeated)) > runs.sizes).tolist()
    out, end = [], 0
    for blocks in pages:
        own = goes[end : (end := end + len(blocks))]
        out.append("\n".join(text for text, g in zip(blocks, own, strict=True) if not g))
    return out


def _lists(values: pa.Array, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)


def _host() -> Column:
    return F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))


def _articles(pages: DataFrame) -> DataFrame:
    """``host, part, key`` and the ``blocks`` of each page's marked article; null if it marks none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(page) for page in batch.column(3).to_pylist()]
            blocks = pa.array([blocks if marked else None for marked, blocks in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], blocks], names=["host", "part", "key", "blocks"])

    return in_batches(pages, run, "host string, part long, key long, blocks array<string>")


def _common_runs(articles: DataFrame) -> DataFrame:
    """One row for each group of articles: ``host``, its number of ``pages`` and the ``runs`` on most of them.

    Rows without a host say that there are pages that mark no article.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, group, words = [], None, 0

        def done() -> Iterator[pa.RecordBatch]:
            if len(found) >= NOTICE_PAGES:
                hashes, counts, contents = run_counts(found, group[0])
                common = hashes[(2 * counts > len(found)) & (contents == -1)]
                columns = [pa.array([group[0]]), pa.array([len(found)], pa.int64()), _lists(pa.array(common), [len(common)])]
                yield pa.RecordBatch.from_arrays(columns, names=["host", "pages", "runs"])
            found.clear()

        for batch in batches:
            if batch.column(3).null_count:
                unmarked = [pa.nulls(1, pa.string()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(unmarked, names=["host", "pages", "runs"])
                batch = batch.filter(batch.column(3).is_valid())
            hosts, parts, _, texts = (c.to_pylist() for c in batch.columns)
            for own, blocks in zip(zip(hosts, parts, strict=True), texts, strict=True):
                full = len(found) >= PAGES_TOGETHER or (words >= WORDS_TOGETHER and len(found) >= NOTICE_PAGES)
                if own != group or full:
                    yield from done()
                    group, words = own, 0
                found.append(blocks)
                words += sum(text.count(" ") + 1 for text in blocks)
        yield from done()

    return in_batches(articles, run, "host string, pages long, runs array<long>")


def _notices(pages: DataFrame) -> tuple[DataFrame, bool]:
    """``host`` and the ``repeated`` runs of hosts whose articles mostly have them; and whether all pages mark an article."""
    own = pages.select(_host().alias("host"), F.xxhash64("page_id").alias("key"), F.coalesce("html", F.lit("")).alias("html"))
    large = own.groupBy("host").agg(F.ceil(F.count("*") / PAGES_TOGETHER).alias("parts")).where("parts > 1").transform(saved)
    part = F.pmod("key", F.coalesce("parts", F.lit(1))).alias("part")
    groups = (
        own.join(sent_if_few(large), "host", "left")
        .select("host", part, "key", "html")
        .transform(_articles)
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", "key")
        .transform(_common_runs)
        .transform(saved)
    )
    # A run counts if it is common in groups that hold most of the host's articles.
    compared = groups.where("host is not null").groupBy("host").agg(F.sum("pages").alias("compared"))
    common = groups.select("host", "pages", F.explode("runs").alias("run")).groupBy("host", "run").agg(F.sum("pages").alias("pages"))
    repeated = common.join(compared, "host").where("2 * pages > compared").select("host", "run").transform(saved)
    lists = repeated.groupBy("host").agg(F.collect_list("run").alias("repeated"))
    lists = F.broadcast(lists) if repeated.count() <= BROADCAST_ROWS else lists
    return lists, groups.where("host is null").isEmpty()


def _marked_texts(pages: DataFrame, notices: DataFrame) -> DataFrame:
    """``page_id, url, text`` of the pages that mark an article, without the ``notices`` of their hosts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, host, repeated in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                marked, blocks = page_blocks(page)
                if marked and repeated:
                    blocks = without_notices(blocks, host, np.array(repeated, np.int64))
                texts.append("\n".join(blocks) if marked else None)
            texts = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["page_id", "url", "text"]).filter(texts.is_valid())

    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), _host().alias("host"))
    own = own.join(notices, "host", "left").select("page_id", "url", "html", "host", "repeated")
    return in_batches(own, run, pages.select("page_id", "url").schema.add("text", "string"))


def _unmarked_blocks(pages: DataFrame) -> DataFrame:
    """``page_id, url`` and the ``blocks`` to judge of the pages that mark no article."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_blocks(page) for page in batch.column(2).to_pylist()]
            blocks = pa.array([None if marked else blocks for marked, blocks in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], blocks], names=["page_id", "url", "blocks"]).filter(blocks.is_valid())

    ids = pages.select("page_id", "url").schema.add("blocks", ArrayType(StringType()))
    return in_batches(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), run, ids)


def _groups(rows: DataFrame) -> DataFrame:
    """One row for each group of pages: ``host``, the ``pages`` with their blocks, and the ``runs`` in them."""
    ids = ", ".join(f"{f.name}:{f.dataType.simpleString()}" for f in rows.select("page_id", "url").schema)
    schema = (
        f"host string, pages array<struct<{ids},blocks:array<string>>>, runs array<struct<run:bigint,pages:int,content:bigint>>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, urls, found, host, words = [], [], [], None, 0

        def done() -> pa.RecordBatch:
            texts = _lists(pa.array([t for blocks in found for t in blocks], pa.string()), [len(b) for b in found])
            columns = [pa.array(ids, types[0]), pa.array(urls, types[1]), texts]
            pages = pa.StructArray.from_arrays(columns, ["page_id", "url", "blocks"])
            hashes, counts, contents = run_counts(found, host)
            runs = pa.StructArray.from_arrays(
                [pa.array(hashes), pa.array(counts.astype(np.int32)), pa.array(contents)], ["run", "pages", "content"]
            )
            group = [pa.array([host]), _lists(pages, [len(ids)]), _lists(runs, [len(hashes)])]
            ids.clear(), urls.clear(), found.clear()
            return pa.RecordBatch.from_arrays(group, names=["host", "pages", "runs"])

        types = None
        for batch in batches:
            types = types or [c.type for c in batch.columns]
            for page, url, blocks, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and (own != host or len(ids) >= PAGES_TOGETHER or words >= WORDS_TOGETHER):
                    yield done()
                    words = 0
                host = own
                ids.append(page)
                urls.append(url)
                found.append(blocks)
                words += sum(text.count(" ") + 1 for text in blocks)
        if ids:
            yield done()

    return in_batches(rows, run, schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages (page_id, url, html)``.

    White space inside a block becomes one space and blocks are joined by line
    feeds.  A null or empty page gives an empty text; a null url is a host of
    its own; repeated rows stay; other columns are ignored.  What only equal
    pages share is no boilerplate.
    """
    notices, all_marked = _notices(pages)
    # Pages are parsed anew each time, which takes less than keeping all their texts.
    texts = _marked_texts(pages, notices)
    return texts if all_marked else texts.unionByName(_unique_texts(_unmarked_blocks(pages).transform(saved)))


def _unique_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` without the blocks that repeat over the pages of a host."""
    schema = pages.select("page_id", "url").schema.add("text", "string")
    groups = (
        pages.select("page_id", "url", "blocks", _host().alias("host"))
        .repartitionByRange("host", F.xxhash64("page_id"))
        .sortWithinPartitions("host", F.xxhash64("page_id"))
        .transform(_groups)
        .withColumn("group", F.monotonically_increasing_id())
        .transform(saved)
    )
    # Each group has counted its pages; the host's number is their sum.
    found = groups.select("group", F.explode("runs").alias("r")).select("group", "r.*")
    several = (F.min("content") == -1) | (F.min("content") < F.max("content"))
    repeated = found.groupBy("run").agg(F.sum("pages").alias("total"), several.alias("several"))
    repeated = repeated.where(F.col("several") & (F.col("total") >= RUN_PAGES)).select("run")
    own = found.join(repeated, "run").groupBy("group").agg(F.collect_list("run").alias("repeated"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                host, held, found = (c.slice(i, 1) for c in batch.columns)
                ids, urls, blocks = held.flatten().flatten()
                texts = _unrepeated(blocks.to_pylist(), host[0].as_py(), found.flatten().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([ids, urls, pa.array(texts, pa.string())], names=schema.names)

    return groups.join(own, "group", "left").select("host", "pages", "repeated").transform(in_batches, run, schema)
