"""Main text of web pages, by templates deduced from each host's pages.

Pages of a host are filled into the same template.  Its parts show up in the
pages as equivalence classes: tokens that occur on exactly the same pages.  A
token is an element (the tags down to it, also with each of its names) or a
block of text with the tags around it.  For each token the host's pages add up
to an occurrence fingerprint, so classes are found by comparing fingerprints
and no host's pages meet in one task.  Valid classes occur once on nearly all
pages and hold an element; their blocks of text belong to the template.

What varies between pages lies in the template's slots.  A page's text is what
the innermost element around all its slots holds, without the elements in it
that hold template text only, and without navigation, notices, forms and the
like.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.reputation import url_host
from rillet.llm.tables import small_batches, staged_side
from rillet.session import stage

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+>", re.DOTALL
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin and end a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
}
#: Blocks of text rather than containers.
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "figcaption"}
#: An open element of these ends where the next of its kind begins.
_SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that never hold main text.
_ASIDE = {
    "footer", "aside", "button", "select", "noscript", "template", "dialog", "menu", "svg", "object",
    "head", "canvas", "audio", "video",
}
#: Elements that hold none either, unless markup goes wrong or a framework wraps the whole page in one.
_USUALLY_ASIDE = {"nav", "form"}
#: Elements around or of the main text, whatever their names say.
_MAIN = {"article", "main"}
_WHOLE = {"html", "body"} | _MAIN
#: Words of class, id and role values that mark such parts.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo "
    "search skip".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Fewer pages of a host do not show what is template.
LEAST_PAGES = 3
#: Share of a host's pages that a class of template tokens is on.
TEMPLATE_PAGES = 0.8
#: With a larger share of the host's text in the template, its pages are copies of one page.
TEMPLATE_TEXT = 0.9
#: Token that stands for the page itself.
_PAGE = 0


class Block(NamedTuple):
    """A block of text: its container's number and path of tags, and whether it lies in navigation or the like."""

    container: int
    path: str
    text: str
    aside: bool


class Page(NamedTuple):
    """Blocks and container elements in page order; container 0 is the page itself."""

    blocks: list[Block]
    #: For each container the number of the one around it.
    around: list[int]
    #: Path of each container, also with each of its names.
    elements: list[str]


class _Open(NamedTuple):
    tag: str
    container: int
    path: str
    #: Whether a tag says that this is no main text.
    aside: bool
    #: Number of the innermost element around it whose name says so; 0 if there is none.
    named: int
    #: Open ``article`` and ``main`` elements within that one.
    mains: int


class _Names:
    """The elements of a page whose names mark them as asides, and its ``nav`` and ``form`` elements, in page order.

    A name alone proves little: the wrapper of a whole page may be called
    ``has-sidebar``.  So an element that holds most of the text around it is no
    aside, unless an ``article`` or ``main`` element lies beside it.  The same goes
    for a ``form`` and for a ``nav`` that is never closed, which are no asides
    either if they hold such an element themselves.
    """

    def __init__(self) -> None:
        self.around = [0]
        self.mains_around = [0]
        self.mains = [0]
        self.tags = [""]

    def add(self, within: _Open, tag: str) -> int:
        self.around.append(within.named)
        self.mains_around.append(within.mains)
        self.mains.append(0)
        self.tags.append(tag if tag in _USUALLY_ASIDE else "")
        return len(self.around) - 1

    def close(self, element: _Open) -> None:
        """Note that an element has an end tag of its own: a ``nav`` then holds only what it should."""
        if element.tag == "nav":
            self.tags[element.named] = "closed"

    def asides(self, sizes: list[int]) -> list[bool]:
        """For each element whether it is an aside, given the characters directly in each."""
        sizes = list(sizes)
        for k in range(len(sizes) - 1, 0, -1):
            sizes[self.around[k]] += sizes[k]
        found = [False]
        for k in range(1, len(sizes)):
            around = self.around[k]
            beside = self.mains[around] > self.mains_around[k]
            wraps = self.tags[k] in _USUALLY_ASIDE and self.mains[k] > 0
            aside = self.tags[k] == "closed" or not wraps and (beside or 2 * sizes[k] <= sizes[0])
            found.append(found[around] or aside)
        return found


def _opened(tag: str, attributes: str, within: _Open, named: _Names, page: Page) -> _Open:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)) if attributes else ""
    # a page's own header is no main text; an article's header holds its title
    header = tag == "header" and "/article" not in within.path and "/main" not in within.path
    aside = within.aside or tag in _ASIDE or header
    inside, mains = within.named, within.mains
    if tag in _MAIN and not aside:
        named.mains[inside] += 1
        mains += 1
    elif tag in _USUALLY_ASIDE or tag not in _WHOLE | _INLINE and not _ASIDE_WORDS.isdisjoint(
        w.lower() for w in _WORD.findall(names)
    ):
        inside, mains = named.add(within, tag), 0
    if tag in _INLINE or tag in _TEXT:
        return _Open(tag, within.container, within.path, aside, inside, mains)
    path = f"{within.path}/{tag}"
    page.around.append(within.container)
    page.elements.extend([path, *(f"{path}.{name}" for name in set(names.split()))])
    return _Open(tag, len(page.around) - 1, path, aside, inside, mains)


def read_page(html: str | None) -> Page:
    """A page's blocks, with references decoded and white space turned into single spaces, and its containers.

    Unclosed elements end with the element around them or at the end of the page.
    """
    html = html or ""
    page = Page([], [0], [])
    stack = [_Open("", 0, "", False, 0, 0)]
    named = _Names()
    found_blocks: list[tuple[_Open, str]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                found_blocks.append((stack[-1], text))
            parts.clear()

    at = 0
    while found := _TAG.search(html, at):
        parts.append(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        closes, tag = found[1], found[2].lower()
        if tag in _RAW and not closes:
            flush()
            end = re.compile(rf"</{re.escape(tag)}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag == "br":
            parts.append(" ")
        if tag in _VOID:
            continue
        switches = tag not in _INLINE
        depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0) if closes or switches else 0
        if closes:
            if depth and stack[depth][3:5] != stack[depth - 1][3:5]:
                switches = True
            if switches:
                flush()
            if depth:
                named.close(stack[depth])
                del stack[depth:]
            continue
        if tag in _SELF_CLOSING and depth and all(x.tag in _INLINE or x.tag in _TEXT for x in stack[depth:]):
            flush()
            del stack[depth:]
        if tag == "body":
            del stack[1 + (len(stack) > 1 and stack[1].tag == "html") :]
        opened = _opened(tag, found[3], stack[-1], named, page)
        if switches or opened[3:5] != stack[-1][3:5]:
            flush()
        stack.append(opened)
    parts.append(html[at:])
    flush()
    sizes = [0] * len(named.around)
    for element, text in found_blocks:
        if not element.aside:
            sizes[element.named] += len(text)
    asides = named.asides(sizes)
    for element, text in found_blocks:
        page.blocks.append(Block(element.container, element.path, text, element.aside or asides[element.named]))
    return page


def _token(path: str, text: str = "") -> int:
    digest = blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def main_text(html: str | None, template: list[int] | None) -> str:
    """The page's main text, one line a block; empty if there is none.

    ``template`` lists the tokens of text that belongs to the host's template.
    Without it all is taken that is not navigation and the like.
    """
    page = read_page(html)
    blocks = [block for block in page.blocks if not block.aside]
    if template:
        known = set(template)
        varying = [0] * len(page.around)
        for block in blocks:
            varying[block.container] += _token(block.path, block.text) not in known
        for k in range(len(varying) - 1, 0, -1):
            varying[page.around[k]] += varying[k]
        # containers that hold all varying blocks lie within each other, so the last is the innermost
        slot = max(k for k, n in enumerate(varying) if n == varying[0])
        blocks = [block for block in blocks if block.container >= slot and varying[block.container]]
    return "\n".join(block.text for block in blocks)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and token of a few pages: pages, occurrences, fingerprint of the pages and characters of text."""
    for batch in small_batches(batches):
        found: dict[tuple[str, int], list[int]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = read_page(html)
            blocks = [block for block in page.blocks if not block.aside]
            if not blocks:
                continue
            mark = zlib.crc32(html.encode("utf-8", "replace"))
            texts = Counter((block.path, block.text) for block in blocks)
            counts = [(_PAGE, 1, sum(len(block.text) for block in blocks))]
            counts += [(_token(path), n, 0) for path, n in Counter(page.elements).items()]
            counts += [(_token(path, text), n, n * len(text)) for (path, text), n in texts.items()]
            for token, n, size in counts:
                row = found.setdefault((host, token), [0, 0, 0, 0])
                row[0] += 1
                row[1] += n
                row[2] += mark
                row[3] += size
        hosts, tokens = zip(*found, strict=True) if found else ((), ())
        columns = list(zip(*found.values(), strict=True)) or [(), (), (), ()]
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (tokens, *columns))],
            names=["host", "token", "pages", "times", "occurrence", "chars"],
        )


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per ``host``: ``template``, the tokens of text that its pages share.

    Needs columns ``host`` and ``html``.  Hosts with few pages, and those whose
    pages differ in next to nothing, have no row.
    """
    counted = (
        pages.mapInArrow(
            _count_tokens, "host string, token long, pages long, times long, occurrence long, chars long"
        )
        .groupBy("host", "token")
        .agg(*(F.sum(name).alias(name) for name in ("pages", "times", "occurrence", "chars")))
        .where((F.col("pages") >= LEAST_PAGES) & (F.col("times") == F.col("pages")))
    )
    tokens = stage(counted, "page-tokens")
    whole = tokens.where(F.col("token") == _PAGE)
    hosts = staged_side(
        whole.select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars")), "page-hosts"
    )
    is_text = (F.col("chars") > 0) & (F.col("token") != _PAGE)
    classes = (
        tokens.join(hosts, "host")
        .where(F.col("pages") >= TEMPLATE_PAGES * F.col("all_pages"))
        .groupBy("host", "all_chars", "pages", "occurrence")
        .agg(
            F.collect_list(F.when(is_text, F.col("token"))).alias("texts"),
            F.sum(F.when(is_text, F.col("chars")).otherwise(0)).alias("chars"),
            F.count_if(~is_text).alias("elements"),
        )
        .where((F.col("elements") > 0) & (F.size("texts") > 0))
    )
    return (
        classes.groupBy("host", "all_chars")
        .agg(F.flatten(F.collect_list("texts")).alias("template"), F.sum("chars").alias("chars"))
        .where(F.col("chars") <= TEMPLATE_TEXT * F.col("all_chars"))
        .select("host", "template")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; pages without main text have an empty one.

    Null urls count as one host, null html as empty.
    """
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    templates = staged_side(host_templates(rows.select("host", "html")), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = map(main_text, batch.column("html").to_pylist(), batch.column("template").to_pylist())
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    schema = rows.select("page_id", "url", F.lit("").alias("text")).schema
    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, schema)
