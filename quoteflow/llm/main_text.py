"""Extract the main text of web pages by a minimum cut.

A page becomes a row of text blocks. A linear classifier over markup, links and length gives
each block a cost for either label; these are the capacities to the two terminals. Edges
between neighbours and between blocks of one parent element make it costly to part them.
The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "select", "option", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
AROUND = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}
BODY = {"article", "main"}
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion disqus footer form header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget".split()
)
BODY_WORDS = set("article body content entry main post story text".split())


class Block(NamedTuple):
    """Text of a block, its parent element's number, and what the classifier looks at."""

    text: str
    parent: int
    linked: int
    other: bool
    body: bool
    heading: bool


def blocks_of(html: str) -> list[Block]:
    """Visible text blocks in page order. Inline markup and line breaks don't end a block."""
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]
    out: list[Block] = []
    words: list[str] = []
    linked = links = number = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(words)).split())
        if text:
            tag, parent, other, body = next(x for x in reversed(stack) if not x[0] or x[0] in BLOCKS)
            out.append(Block(text, stack[-2][1] if len(stack) > 1 and tag in ("p", "li") else parent, linked, other, body, tag in ("h1", "h2", "h3", "h4", "h5", "h6")))
        words.clear()
        linked = 0

    while found := MARKUP.search(html, at):
        if found.start() > at:
            words.append(html[at : found.start()])
            linked += links and found.start() - at
        at = found.end()
        ending, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br" or tag in ("td", "th"):
            words.append(" ")
        if tag in BLOCKS:
            close()
        if ending:
            links = max(0, links - (tag == "a"))
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in HIDDEN:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html) if tag in ("script", "style", "title", "textarea") else at
        elif tag not in VOID and not rest.endswith("/"):
            links += tag == "a"
            if tag in ("p", "li") and stack[-1][0] == tag:
                stack.pop()
            if tag in BLOCKS:
                number += 1
                names = {word for m in NAMES.finditer(rest) for word in re.split(r"[\s_-]+|(?<=[a-z])(?=[A-Z])", m[1] or m[2] or m[3] or "") for word in (word.lower(),)} if "=" in rest else set()
                _, _, other, body = stack[-1]
                body_here = tag in BODY or bool(names & BODY_WORDS)
                other = other or tag in AROUND and not (tag == "header" and body) or bool(names & OTHER_WORDS) and tag not in BODY and tag != "body"
                stack.append((tag, number, other, body or body_here))
    words.append(html[at:])
    close()
    return out


def score(block: Block) -> float:
    """How much cheaper it is to call the block content than boilerplate."""
    words = block.text.count(" ") + 1
    return 5.0 * block.body - 12.0 * block.other + 0.5 * block.heading + min(words, 40) / 8 - 4.0 * min(1.0, block.linked / len(block.text)) - 1.0


def minimum_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The labelling with the least sum of scores lost and edges cut; True: content.

    A block whose score outweighs all of its undecided edges keeps its own label in any
    minimum cut. Such blocks are settled first; maximum flow decides among the others."""
    near: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    left, label = dict(enumerate(scores)), [False] * len(scores)
    queue = deque(left)
    while queue:
        i = queue.popleft()
        if i in left and abs(left[i]) > sum(near[i].values()):
            label[i] = left.pop(i) > 0
            for j, weight in near[i].items():
                del near[j][i]
                left[j] += weight if label[i] else -weight
                queue.append(j)
    if left:
        for i in _source_side(left, near):
            label[i] = True
    return label


def _source_side(scores: dict[int, float], near: list[dict[int, float]]) -> set[int]:
    """Nodes that the source still reaches after a maximum flow over shortest paths."""
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in scores} | {source: {}, sink: {}}
    for i, value in scores.items():
        a, b = (source, i) if value > 0 else (i, sink)
        room[a][b], room[b][a] = abs(value), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return came.keys() - {source}
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        least = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= least
            room[b][a] = room[b].get(a, 0.0) + least


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line ends; empty for null, empty and bare pages."""
    blocks = blocks_of(html or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = 0.3
        if block.parent in last:
            edges[last[block.parent], i] = edges.get((last[block.parent], i), 0.0) + 1.0
        last[block.parent] = i
    kept = minimum_cut([score(b) for b in blocks], edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length for each row of pages (page_id, url, html).
    Repeated rows and rows without an id come back as they are; other columns are ignored."""
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(_rows, "page_id long, url string, text string, n_chars long")


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet"))
