"""Main text of web pages, by the container that a host's pages agree on.

Each page proposes the container that holds its running text, as a path of
generalised tags and classes. The pages of a host vote, weighted by that text, and
every page is read again with its host's winning path. A page without that path
keeps its own proposal.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm.url_rules import url_parts
from offerkit.session import saved

#: Tags whose content is never running text.
SILENT = frozenset("script style noscript template textarea select option button svg iframe object title head".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
#: Of those, the tags that never stand around a whole page.
APART = BOILERPLATE_TAGS - {"form"}
#: Share of a page's running text from which a form, or a container with a boilerplate name, stands around the page.
PAGE_WIDE_FORM, PAGE_WIDE = 0.5, 0.9
#: Names of boilerplate: ``comment-list`` and ``cookie-bar``, but not ``has-sidebar`` or the state ``comments-open``.
BOILERPLATE_NAME = re.compile(
    r"(?:site[-_]?)?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav(?:bar|igation)?|menu|breadcrumbs?|header|footer|side-?bar|widgets?|cookies?|consent|notice|alert|popup|"
    r"modal|comments?|discussion|replies|disqus|share|social|related|recommended|newsletter|subscribe|login|search)"
    r"(?:[-_](?!(?:open|closed|on|off|enabled|disabled)$)[\w-]*)?"
    r"|(?:user|reader|visitor|post|article|entry|page)[-_](?:ads?|comments?|discussion|share|sidebar|nav(?:bar|igation)?|footer|widgets?)(?:[-_][\w-]*)?",
    re.I,
)
#: Tags that declare a page's content. They and the page itself are never boilerplate by name.
CONTENT = frozenset("main article".split())
WHOLE = CONTENT | {"html", "body"}
CONTAINERS = frozenset("html body main article section div table tbody tr td center blockquote".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p "
    "pre section summary table ul".split()
)
#: Tags that end an open tag of their kind, and the tags that keep outer ones open.
ENDS_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Share of a page's running text that its declared content must hold to be chosen.
MOST = 0.6


@dataclass
class Box:
    tag: str
    parent: int
    path: str
    boilerplate: bool


def read_page(page: str) -> tuple[list[Box], list[tuple[int, bool, str]]]:
    """The containers of a page, and its text in order: container number, whether in a link, and text.

    Tags that lay out blocks leave a space, so that words of neighbouring blocks stay apart.
    """
    boxes = [Box("", -1, "", False)]
    stack, texts, links, at = [("", 0)], [], 0, 0

    def say(text: str) -> None:
        texts.append((stack[-1][1], links > 0, text))

    def close(tags: Container[str], within: Callable[[str], bool]) -> None:
        """End the innermost open tag among ``tags``, unless one that is not ``within`` reach comes first."""
        nonlocal links
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in tags:
                if stack[depth][1] != stack[depth - 1][1]:
                    links = 0
                del stack[depth:]
                return
            if not within(stack[depth][0]):
                return

    while found := MARKUP.search(page, at):
        if found.start() > at:
            say(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = max(links + (-1 if found[1] else 1), 0)
        if tag not in INLINE:
            say(" ")
        if found[1]:
            close((tag,), lambda _: True)
        elif tag in SILENT:
            if tag != "head" and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag not in VOID and not found[3].endswith("/"):
            if tag in ENDS_PARAGRAPH:
                close(("p",), INLINE.__contains__)
            if tag in ENDS_SIBLING:
                siblings, bounds = ENDS_SIBLING[tag]
                close(siblings, lambda t: t not in bounds)
            names = " ".join(n[1] or n[2] or n[3] for n in NAMES.findall(found[3])).split()
            # The header of an article holds its headline and lead.
            headline = tag == "header" and any(t == "article" for t, _ in stack)
            boilerplate = not headline and (tag in BOILERPLATE_TAGS or (tag not in WHOLE and any(map(BOILERPLATE_NAME.fullmatch, names))))
            above = stack[-1][1]
            if tag in CONTAINERS or boilerplate:
                step = ".".join([tag, *sorted(re.sub(r"\d+", "#", n).lower() for n in names)])
                stack.append((tag, len(boxes)))
                boxes.append(Box(tag, above, f"{boxes[above].path}>{step}", boilerplate))
            elif tag not in INLINE:
                stack.append((tag, above))
    if at < len(page):
        say(html.unescape(page[at:]))
    _clear_page_wide(boxes, texts)
    return boxes, texts


def _running_text(boxes: list[Box], texts: list[tuple[int, bool, str]], boilerplate: bool) -> list[int]:
    """Length of the text outside links in each container, with or without what ``boilerplate`` holds."""
    held = [0] * len(boxes)
    for box, in_link, text in texts:
        if not in_link:
            held[box] += len(text.strip())
    for i in range(len(boxes) - 1, 0, -1):
        if boxes[i].boilerplate and not boilerplate:
            held[i] = 0
        held[boxes[i].parent] += held[i]
    return held


def _clear_page_wide(boxes: list[Box], texts: list[tuple[int, bool, str]]) -> None:
    """A form or named container around a page's running text is no boilerplate, unless the page declares its content elsewhere."""
    if all(b.tag in APART or not b.boilerplate for b in boxes):
        return
    held = _running_text(boxes, texts, boilerplate=True)

    def above(i: int) -> Iterator[int]:
        while i > 0:
            yield i
            i = boxes[i].parent

    for i, box in enumerate(boxes):
        if box.boilerplate and box.tag not in APART and held[i] > (PAGE_WIDE_FORM if box.tag == "form" else PAGE_WIDE) * held[0]:
            around = set(above(i))
            content = [list(above(j)) for j, b in enumerate(boxes) if b.tag in CONTENT and j not in around]
            box.boilerplate = any(i not in path and not any(boxes[j].boilerplate for j in path) for path in content)


def propose(page: str) -> tuple[str, int]:
    """Path of the container of a page's running text, and the length of that text.

    That is the page's only ``main`` or ``article`` if it holds most of the text,
    else the innermost container that leaves out nothing but boilerplate and links.
    """
    boxes, texts = read_page(page)
    held = _running_text(boxes, texts, boilerplate=False)
    declared = [False] * len(boxes)
    content = []
    for i, box in enumerate(boxes[1:], 1):
        declared[i] = declared[box.parent] or box.tag in CONTENT
        if declared[i] and not declared[box.parent] and held[i]:
            content.append(i)
    if len(content) == 1 and held[content[0]] > MOST * held[0]:
        return boxes[content[0]].path, held[content[0]]
    best = 0
    for i, box in enumerate(boxes[1:], 1):
        if box.parent == best and held[i] == held[0] > 0:
            best = i
    return boxes[best].path, held[best]


def extract(page: str, path: str | None) -> str:
    """Running text inside the containers at ``path``, or at the page's own proposal if it has none there."""
    boxes, texts = read_page(page)
    if path is None or all(b.path != path for b in boxes):
        path = propose(page)[0]
    inside = [False] * len(boxes)
    for i, box in enumerate(boxes):
        inside[i] = box.path == path or (i > 0 and inside[box.parent] and not box.boilerplate)
    return " ".join("".join(text for box, _, text in texts if inside[box]).split())


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order, one space apart. Null or
    empty pages have empty text. Pages without a host vote together. Repeated rows
    stay repeated; other columns are ignored.
    """
    host = url_parts(F.col("url"))[0]

    def proposals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [propose(p.as_py() or "") for p in batch.column(1)]
            columns = [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "path", "size"])

    votes = pages.select(host.alias("host"), "html").mapInArrow(proposals, "host string, path string, size long")
    totals = votes.where("size > 0").groupBy("host", "path").agg(F.sum("size").alias("size"))
    winners = saved(spark, totals.groupBy("host").agg(F.max(F.struct("size", "path"))["path"].alias("path")), "host_paths")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [extract(p.as_py() or "", path.as_py()) for p, path in zip(batch.column(2), batch.column(3))]
            columns = [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    read = pages.select("page_id", "url", "html", host.alias("host")).join(winners, "host", "left")
    return read.select("page_id", "url", "html", "path").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
