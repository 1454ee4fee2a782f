"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text. A linear classifier gives each block a cost for
being labelled as boilerplate or as content; blocks that follow each other and
blocks of one parent element pay for having different labels. A minimum cut finds
the labelling with the least total cost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from landfall.llm.arrow_text import slices
from landfall.llm.min_cut import source_side

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")

#: Elements whose inside is never text of the page.
_HIDDEN = {"script", "style", "head", "title", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button"}
#: Those of them that hold no elements, so that everything up to their end tag, or to the end of the page, is theirs.
_RAW = {"script", "style", "title", "iframe", "textarea"}
#: Elements that stand inside a line of text; all others end a block.
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time "
    "tt u var wbr".split()
)
_CONTAINERS = set("html body main article section nav header footer aside form div ul ol dl table blockquote figure details dialog".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "dialog"}
_CONTENT_TAGS = {"article", "main"}
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumb\w*|comment\w*|consent|cookie\w*|disqus|footer|menu\w*|nav\w*|newsletter|"
    r"notice|pagination|popup|promo\w*|related|respond|share|sharing|sidebar\w*|social|sponsor\w*|subscribe|toolbar|widget\w*)(?:$|[\s_-])",
    re.I,
)

#: Names of page headers; in an article they name its own title.
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)

#: Classifier weights, in hundredths; above zero speaks for content.
BIAS, IN_ARTICLE, IN_BOILERPLATE, ALL_LINKS, LONG, SENTENCE = -40, 400, -1600, -500, 150, 80
#: Cost of a label change between neighbours, and between blocks of one parent.
NEIGHBOURS, SIBLINGS = 40, 60


@dataclass
class Block:
    text: str
    linked: int
    links: int
    parent: int
    article: bool
    boilerplate: bool
    heading: bool


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in page order, with character references decoded and white space made one space.

    Elements that are never closed end with their parent. Elements are marked as
    boilerplate by their tag or name, with all that they hold. A marked element around
    the page's article and over half of its text, such as a form around the whole
    page or a wrapper named after the sidebar in it, is no boilerplate.
    """
    marks, landmarks = [0], {}
    found = list(_marked_blocks(html, marks, landmarks))
    sizes = [0] * len(marks)
    for block in found:
        sizes[block.boilerplate] += len(block.text)
    for i in range(len(marks) - 1, 0, -1):
        sizes[marks[i]] += sizes[i]
    around, mark = set(), next((landmarks[rank] for rank in sorted(landmarks)), 0)
    while mark:
        around.add(mark)
        mark = marks[mark]
    bad = [False] * len(marks)
    for i in range(1, len(marks)):
        bad[i] = bad[marks[i]] or not (i in around and 2 * sizes[i] > sizes[0])
    return [replace(block, boilerplate=bad[block.boilerplate]) for block in found]


def _marked_blocks(html: str, marks: list[int], landmarks: dict[int, int]) -> Iterator[Block]:
    """Blocks whose ``boilerplate`` is the number of the innermost marked element around them, or 0.

    ``marks`` gets the number around each marked element. ``landmarks`` gets that around
    the first article (0), the first title (1) and the first paragraph (2).
    """
    stack = [("", False, 0, 0)]
    parts: list[str] = []
    linked = links = parents = depth = at = 0
    heading = hidden = False
    unclosed: set[str] = set()

    def flush() -> Iterator[Block]:
        nonlocal linked, links
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            _, article, boilerplate, parent = stack[-1]
            yield Block(text, linked, links, parent, article, boilerplate, heading)
        parts.clear()
        linked = links = 0

    def take(text: str) -> None:
        nonlocal linked
        if hidden:
            return
        parts.append(text)
        if depth:
            linked += len(text.strip())

    while token := _TOKEN.search(html, at):
        take(html[at:token.start()])
        at = token.end()
        closing, name = token[1], (token[2] or "").lower()
        if not name:
            continue
        if name in _HIDDEN and not closing:
            if name not in _RAW and name != "head":
                # Without an end tag of its own, such an element hides the text up to the next block.
                tag = None if name in unclosed or token[3].endswith("/") else re.compile(rf"<(/?){name}\b[^>]*>", re.I).search(html, at)
                if tag and tag[1]:
                    at = tag.end()
                elif not token[3].endswith("/"):
                    hidden = True
                    if not tag:
                        unclosed.add(name)
            elif not token[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                body = re.compile(r"<body\b", re.I).search(html, at) if name == "head" else None
                at = end.end() if end else body.start() if body else len(html) if name != "head" else at
            continue
        if name in _INLINE:
            if name == "a":
                depth = 0 if closing else 1
                links += depth
            elif name in ("br", "img", "wbr"):
                parts.append(" ")
            continue
        if name in ("option", "optgroup"):
            continue
        hidden = False
        yield from flush()
        depth = 0
        heading = name in _HEADINGS and not closing
        rank = 0 if name in _CONTENT_TAGS else {"h1": 1, "p": 2}.get(name)
        if rank is not None and not closing:
            landmarks.setdefault(rank, stack[-1][2])
        if name not in _CONTAINERS:
            continue
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        _, article, mark, _ = stack[-1]
        names = " ".join(filter(None, (x for m in _NAMES.findall(token[3]) for x in m)))
        named = _BOILERPLATE_NAMES.search(names) or not article and (name == "header" or _HEADER_NAMES.search(names))
        if name in _BOILERPLATE_TAGS or name not in ("html", "body") and named:
            marks.append(mark)
            mark = len(marks) - 1
        parents += 1
        stack.append((name, article or name in _CONTENT_TAGS, mark, parents))
    take(html[at:])
    yield from flush()


def _link_lists(found: list[Block]) -> set[int]:
    """Blocks that are mostly links and stand next to another such block of their parent; headings are none."""
    last: dict[int, int] = {}
    listed: set[int] = set()
    for i, block in enumerate(found):
        if block.heading:
            continue
        mostly = 2 * block.linked > len(block.text)
        if mostly and (before := last.get(block.parent, -1)) >= 0:
            listed |= {before, i}
        last[block.parent] = i if mostly else -1
    return listed


def _balance(block: Block, listed: bool) -> int:
    """The classifier's sum for a block. In an article, links count only in a block or list with many of them."""
    plain = block.article and (block.heading or block.links <= 1 and not listed)
    share = 0 if plain else min(1.0, block.linked / len(block.text))
    length = min(1.0, len(block.text) / 200)
    ends = block.text[-1] in ".!?\"'”»…。"
    return round(BIAS + IN_ARTICLE * block.article + IN_BOILERPLATE * block.boilerplate + ALL_LINKS * share + LONG * length + SENTENCE * ends)


def main_text(html: str) -> list[str]:
    """The blocks of a page that are content, in page order."""
    found = blocks(html)
    links = [(i, i + 1, NEIGHBOURS) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            links.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    listed = _link_lists(found)
    content = source_side([_balance(b, i in listed) for i, b in enumerate(found)], links)
    return [b.text for b, keep in zip(found, content) if keep]


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` with content blocks joined by an empty line, and ``n_chars``.

    Only ``page_id``, ``url`` and ``html`` are read. A null or empty page, and one without content, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = ["\n\n".join(main_text(page.as_py() or "")) for page in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
