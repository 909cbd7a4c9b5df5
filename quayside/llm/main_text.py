"""The main text of web pages.

Pages of one host are merged into a site style tree: for each branch of elements (a path of tags
and class names), how many distinct pages have it, with which arrangement of children and with
which text.  The entropy of both tells a branch that looks and reads the same everywhere, such as
a notice, from one that carries content.  Paragraphs, headings and list items are the tree's content
nodes: one whose very text stands in many of a site's pages says little about any.  Nodes of low
importance go from each page, besides those that their tag, class or role marks as menus, forms,
adverts, comments and the like.  Such a mark is passed over where it would take most of a page's text.

Pages are read in time proportional to their length, however broken they are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import record_batch
from quayside.workspace import cut_lineage

#: Distinct pages of a host that a branch needs before its entropy says anything, and the
#: importance (entropy over the largest possible) below which it goes.
LEAST_PAGES, LEAST_IMPORTANCE = 5, 0.4
#: The pages of a host are read in so many groups, so that a large site isn't one task's work.
GROUPS = 64

#: Elements nest no deeper in browsers either; what would lie deeper becomes a sibling.
DEEPEST = 512
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)", re.DOTALL)
#: In a tag, what ends it, or a quote that opens a value.
STOP = re.compile(r""">|=\s*+["']""")
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new one of the same group ends, unless one of the others lies between.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "select", "article", "main", "section", "div", "body", "td", "th"}
NOISE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Elements that are not part of the text that readers see.
UNSEEN_TAGS = {"noscript", "template", "svg", "head", "object", "canvas", "audio", "video", "math"}
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alertdialog", "alert", "menu",
               "menubar", "toolbar"}
NOISE_WORDS = {"ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo",
               "promotion", "banner", "cookie", "cookies", "consent", "gdpr", "notice", "notification", "alert", "newsletter",
               "disclaimer", "subscribe", "subscription", "signup", "login", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb",
               "breadcrumbs", "pagination", "pager", "footer", "masthead", "comment", "comments", "discussion", "disqus", "respond", "replies",
               "share", "sharing", "social", "related", "recommended", "popup", "modal", "overlay", "widget", "toolbar"}
#: Readers' remarks can be longer than the text that they are about.
REMARK_WORDS = {"comment", "comments", "discussion", "disqus", "respond", "replies"}
#: Words that mark noise outside an article, where they don't belong to its title.
OUTER_WORDS = {"header", "topbar"}
CONTAINERS = {"div", "section", "ul", "ol", "dl", "table", "header", "figure", "blockquote", "center", "fieldset", "details"}


class _Element:
    __slots__ = ("tag", "path", "parent", "marks", "unseen", "link", "article", "begin", "children")

    def __init__(self, tag: str, path: int, parent: _Element | None, marks: frozenset[str], unseen: bool, link: bool,
                 article: _Element | None, begin: int) -> None:
        self.tag, self.path, self.parent, self.marks, self.unseen, self.link = tag, path, parent, marks, unseen, link
        self.article, self.begin, self.children = article, begin, []


def _labelled(tag: str, attributes: str, inside: bool) -> tuple[str, frozenset[str], bool, bool]:
    """An element's label in its path, what marks it as noise, whether it is unseen, and whether it holds the article."""
    names, unseen, holds = [], tag in UNSEEN_TAGS, tag in ("article", "main")
    marks = {f"<{tag}>"} if tag in NOISE_TAGS or (tag == "header" and not inside) else set()
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name in ("class", "id"):
            before = ""
            for whole in value.split():
                words = re.findall("[a-z]+", whole)
                names += words
                marked = {w for last, w in zip([before, *words], words) if last not in ("has", "with", "no")}
                before = words[-1] if words else before
                if tag not in ("html", "body", "main") and (marked & NOISE_WORDS or not inside and marked & OUTER_WORDS):
                    marks.add(whole)
        elif name == "role":
            holds = holds or value == "main"
            if value in NOISE_ROLES:
                marks.add(f"role={value}")
        elif name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            unseen = True
    return ".".join([tag, *names]), frozenset(marks), unseen, holds


def _digest(*parts: object) -> int:
    """64 bits of some values together, as a signed number."""
    return xxhash.xxh3_64_intdigest(repr(parts)) - (1 << 63)


def _tag_end(page: str, at: int, unpaired: set[str]) -> int:
    """Where the tag whose attributes begin at ``at`` ends, or -1.  Quotes enclose a value only behind
    an equals sign and where they are closed; ``unpaired`` has those that no longer are."""
    while found := STOP.search(page, at):
        quote = found[0][-1]
        if quote == ">":
            return found.start()
        end = -1 if quote in unpaired else page.find(quote, found.end())
        if end < 0:
            unpaired.add(quote)
        at = max(found.end(), end + 1)
    return -1


def _noise(elements: list[_Element], passed: set[str]) -> dict[_Element, _Element | None]:
    """For each element the outermost one around and with it that has a mark that isn't passed over."""
    found: dict[_Element, _Element | None] = {}
    for element in elements:  # parents come first
        found[element] = found.get(element.parent) or (element if element.marks - passed else None)
    return found


def _passed_marks(blocks: list[tuple[str, _Element, int]], elements: list[_Element]) -> set[str]:
    """Marks that would take more of the text outside links than they leave."""
    passed: set[str] = set()
    while True:
        left, taken = 0, {}
        noise = _noise(elements, passed)
        for _, element, size in blocks:
            if found := noise[element]:
                taken[found.marks] = taken.get(found.marks, 0) + size
            else:
                left += size
        remarks = lambda marks: any(REMARK_WORDS & {*re.findall("[a-z]+", m)} for m in marks)
        most = max((m for m in taken if not left or not remarks(m)), key=taken.__getitem__, default=None)
        if most is None or taken[most] <= left:
            return passed
        passed |= most


class _TextDigests:
    """Digests of any run of texts, each from the digests of the texts up to its ends."""

    FACTOR, INVERSE, BITS = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64), (1 << 64) - 1

    def __init__(self, texts: list[str | None]) -> None:
        self._sums, self._backs, power, back = [0], [1], 1, 1
        for text in texts:
            self._sums.append(self._sums[-1] + (0 if text is None else power * xxhash.xxh3_64_intdigest(text)) & self.BITS)
            if text is not None:
                power, back = power * self.FACTOR & self.BITS, back * self.INVERSE & self.BITS
            self._backs.append(back)

    def __call__(self, begin: int, end: int) -> int:
        return ((self._sums[end] - self._sums[begin]) * self._backs[begin] & self.BITS) - (1 << 63)


def _main_blocks(blocks: list[tuple[str, _Element, int]]) -> list[str]:
    """The blocks in marked articles, unless more text lies outside; several short articles are then teasers."""
    inside = sum(size for _, element, size in blocks if element.article)
    articles = {element.article for _, element, _ in blocks if element.article}
    if articles and 2 * inside >= sum(size for *_, size in blocks):
        return [text for text, element, _ in blocks if element.article]
    return [text for text, element, _ in blocks if len(articles) < 2 or not element.article]


def read_page(page: str, low: frozenset[int] = frozenset()) -> tuple[str, set[tuple[int, int, int]]]:
    """A page's main text without the nodes in ``low``, and its nodes, all told by digests.

    A branch is ``(path, tags of its children, text)``; a branch of noise has all of its text, others
    have theirs without the noise in them.  A block of text is ``(its path and text, 0, 0)``.
    """
    stack = [_Element("", 0, None, frozenset(), False, False, None, 0)]
    elements, opened, unpaired = [stack[0]], Counter(), set()
    blocks: list[tuple[str, _Element, int]] = []
    containers: list[tuple[_Element, int]] = []
    line: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            if text and (not low or _digest(stack[-1].path, text) not in low):
                blocks.append((text, stack[-1], max(len(text) - linked, 0)))
            line.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        line.append(text)
        linked += len(text) if stack[-1].link else 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            if stack[-1].tag not in INLINE:
                end_block()
            element = stack.pop()
            opened[element.tag] -= 1
            if element.tag in CONTAINERS and not element.unseen:
                containers.append((element, len(blocks)))

    at = 0
    while found := TAG.search(page, at):
        if found.start() > at and not stack[-1].unseen:
            add(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        end = _tag_end(page, at, unpaired)
        attributes, at = page[at:end], end + 1
        if end < 0:  # the page breaks off within the tag
            at = len(page)
            break
        if found[1]:
            depth = opened[tag] and next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag)
            if depth:
                close(depth)
            elif tag == "p":
                end_block()
            continue
        if tag not in INLINE and tag != "br":
            # A block ends an open paragraph, and an item its predecessor.
            ended = ENDED.get(tag, set()) | {"p"}
            for k in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ended) else ():
                if stack[k].tag in ended:
                    close(k)
                    break
                if stack[k].tag in SCOPES - ended:
                    break
            end_block()
        elif tag == "br":
            line.append(" ")
        if tag in RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            close_at = page.find(">", at)
            at = close_at + 1 if end and close_at >= 0 else len(page)
            continue
        close(DEEPEST)
        parent = stack[-1]
        parent.children.append(tag)
        if tag in VOID:
            continue
        label, marks, unseen, holds = _labelled(tag, attributes, parent.article is not None)
        path = parent.path if tag in INLINE else _digest(parent.path, label)
        if tag in INLINE:  # part of a block, which goes without it
            unseen, marks = unseen or bool(marks), frozenset()
        element = _Element(tag, path, parent, marks, parent.unseen or unseen or path in low, parent.link or tag == "a", parent.article, len(blocks))
        if holds and not element.article:
            element.article = element
        stack.append(element)
        elements.append(element)
        opened[tag] += 1
    if not stack[-1].unseen:
        add(page[at:])
    close(1)
    end_block()
    noise = _noise(elements, _passed_marks(blocks, elements))
    every, clean = (_TextDigests([None if only_clean and noise[own] else text for text, own, _ in blocks]) for only_clean in (False, True))
    nodes = {(e.path, _digest(" ".join(e.children)), (every if noise[e] else clean)(e.begin, end)) for e, end in containers}
    nodes |= {(_digest(own.path, text), 0, 0) for text, own, _ in blocks if not noise[own]}
    return "\n".join(_main_blocks([b for b in blocks if not noise[b[1]]])), nodes


def unimportant_nodes(pages: DataFrame) -> DataFrame:
    """``(host, low)``: for each host that has any, the branches that look and read alike on all their
    pages, and the blocks whose very text many of the host's pages have."""
    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(host, *node, key) for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()) if page
                    for key in [_digest(page)] for node in [(0, 0, 0), *read_page(page)[1]]]
            columns = zip(*rows) if rows else [()] * 5
            yield record_batch(**{name: pa.array(x, kind) for name, kind, x in zip(
                ("host", "path", "style", "content", "page"), (pa.string(), *[pa.int64()] * 4), columns)})

    # Copies of a page count once, or an article that was copied would look like a notice.
    nodes = (pages.select("host", "html").mapInArrow(seen, "host string, path long, style long, content long, page long").distinct()
             .withColumn("is_block", (F.col("style") == 0) & (F.col("content") == 0)))
    # Both kinds are counted in one go and few nodes are left of them, so that pages are taken apart once.
    own = ["host", "path", "is_block"]
    counts = nodes.groupingSets([[*own, "style"], [*own, "content"]], *own, "style", "content").agg(F.count("*").alias("n"))
    of = lambda kind: F.when(F.col(kind).isNotNull(), F.col("n"))
    entropy = lambda n: F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)
    is_page = "(is_block AND path = 0)"
    found = cut_lineage(counts.groupBy(own).agg(
        F.sum(of("style")).alias("pages"), F.greatest(entropy(of("style")), entropy(of("content"))).alias("entropy"))
        .where(f"pages >= {LEAST_PAGES} OR {is_page}"))
    branches = found.where("NOT is_block").select("host", "path", "pages", (F.col("entropy") / F.log("pages")).alias("importance"))
    # What a block's presence tells of a page, over what the rarest block's would.  Path 0 is the page itself.
    site = found.where(is_page).select("host", F.col("pages").alias("site"))
    blocks = found.where(f"is_block AND NOT {is_page}").join(site, "host").select(
        "host", "path", "pages", (1 - F.log("pages") / F.log("site")).alias("importance"))
    return (branches.unionByName(blocks).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
            .groupBy("host").agg(F.collect_list("path").alias("low")))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, which holds ``page_id``, ``url`` and ``html``.

    ``text`` has the blocks of the article in page order, one to a line, with character references
    decoded and white space within a block turned into one space.  Pages that mark no article, or
    have most of their text outside, give the other blocks too.  A null or empty page has an empty text; pages whose url is
    null or has no host form a site together.  Repeated rows give their result again; other
    columns are ignored; an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_page(page or "", frozenset(low or ()))[0]
                     for page, low in zip(batch.column("html").to_pylist(), batch.column("low").to_pylist())]
            yield record_batch(page_id=batch.column("page_id"), url=batch.column("url"), text=pa.array(texts, pa.string()))

    low = unimportant_nodes(pages).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    pages = pages.withColumn("group", F.pmod(F.xxhash64("page_id"), F.lit(GROUPS)).cast("int"))
    return pages.join(low.hint("shuffle_hash"), ["host", "group"], "left").select("page_id", "url", "html", "low").mapInArrow(
        extracted, "page_id long, url string, text string")
