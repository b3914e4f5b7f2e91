"""Main text of web pages by minimum-cut labelling of text blocks.

A page is cut into text blocks. For each block a small linear classifier gives the cost of
calling it content and the cost of calling it boilerplate; these are the capacities to the
two terminals of a flow network. Edges between neighbouring blocks, stronger the nearer they
are in the page's tree, make it costly to label neighbours differently. The minimum cut,
found by maximum flow, is the cheapest labelling of the whole page.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame, SparkSession

from logweave.llm.common import map_columns, read_columns

SCHEMA = "page_id long, url string, text string, n_chars long"

#: An attribute as HTML reads it: a name, and a value in quotes or up to the next blank.
ATTRIBUTE = r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)?+)?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
#: A comment; a tag with its slash, name and attributes; a declaration or a malformed tag.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|" + re.sub(r"\((?!\?)", "(?:", ATTRIBUTE) + r")*+)(?:>|\Z)"
                    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S)
#: Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template title svg math iframe object canvas audio video select datalist textarea button".split())
#: Silent elements whose content is no markup: only their own closing tag ends them, whatever stands before it.
RAW = frozenset("script style noscript title iframe textarea".split())
RAW_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I) for tag in RAW}
#: A script within a comment of a script has a closing tag of its own.
SCRIPT_MARKS = re.compile(r"<!--(?!-?>)|-->|</?script(?=[\s/>]|\Z)", re.I)
#: Elements that stay inside a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of its own group.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
#: Evidence by the elements around a block: above 0 speaks for boilerplate.
AROUND = {"nav": 9.0, "footer": 9.0, "aside": 9.0, "form": 9.0, "menu": 9.0, "dialog": 9.0, "header": 7.0,
          "article": -5.0, "main": -3.0}
#: What parts of a page are called in a class, id or role, if they are boilerplate, and if they hold the content.
BAD_NAMES = frozenset("""ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner
    sidebar aside menu nav navbar navigation breadcrumb breadcrumbs header masthead footer comment comments reply replies
    discussion respond disqus cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe signup
    login share sharing social related recommended widget toolbar pagination pager search copyright legal complementary
    contentinfo""".split())
GOOD_NAMES = frozenset("article post entry story content body main text".split())
#: Last words of a name that only say that it is a container, and first words that make it a state of something else.
CONTAINERS = frozenset("area bar block box buttons container group inner items links list outer panel posts section wrap wrapper".split())
STATES = frozenset("has no is not with without show hide js overflow".split())
#: From this much evidence on, an element is marked as boilerplate.
MARKED = 7.0


@dataclass
class Element:
    parent: int
    depth: int
    evidence: float
    #: Whether the mark comes from a name or a form, which can also lie around a whole page.
    doubtful: bool = False


@dataclass
class Block:
    text: str
    element: int
    link_share: float

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def is_prose(self) -> bool:
        return self.link_share < 0.3 and (self.words >= 25 or self.words >= 8 and self.text.endswith((".", "!", "?")))


def names_boilerplate(name: str, inside_article: bool = False) -> bool:
    """Whether a class, id or role as a whole names a boilerplate part of a page.

    What counts is the noun that a compound ends in: ``site-footer`` is a footer and ``comment-list`` holds comments, but
    ``header-image`` is an image and ``has-sidebar`` a state of something else.
    """
    words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
    while len(words) > 1 and words[-1] in CONTAINERS:
        words.pop()
    if not words or words[0] in STATES or words[-1] not in BAD_NAMES:
        return False
    return not (words[-1] in ("header", "banner") and (inside_article or not GOOD_NAMES.isdisjoint(words)))


def _evidence(tag: str, attributes: str, inside_article: bool) -> tuple[float, bool, bool]:
    """Evidence that an element adds, whether its mark is doubtful, and whether its content is hidden."""
    value, names = AROUND.get(tag, 0.0), []
    if tag == "header" and inside_article:
        value = 0.0  # holds the article's own headline
    for name, given in ATTRIBUTES.findall(attributes):
        name, given = name.lower(), given.strip("\"'")
        if name in ("class", "id", "role"):
            names += given.split()
        elif name == "hidden" or (name == "aria-hidden" and given.lower() == "true") \
                or (name == "style" and re.search(r"(?:^|[;\s])display\s*:\s*none", given.lower())):
            return value, False, True
    if "hidden" in names:
        return value, False, True
    certain = value >= MARKED and tag != "form"
    if tag not in ("body", "html", "main") and not {"article", "main"} & set(names) \
            and any(names_boilerplate(n, inside_article) for n in names):
        value += 9.0
    elif any(w in GOOD_NAMES for n in names for w in re.findall("[a-z]+", n.lower())):
        value -= 2.0
    return value, value >= MARKED and not certain, False


def raw_end(page: str, at: int, tag: str) -> int:
    """Place after the closing tag of the raw element whose content starts at ``at``; the page's end if it has none."""
    found = None
    if tag == "script":
        comment = inner = False
        for found in SCRIPT_MARKS.finditer(page, at):
            mark = found[0].lower()
            if mark == "</script" and not inner:
                break
            if mark in ("<!--", "-->"):
                comment, inner = mark == "<!--", inner and mark == "<!--"
            else:
                inner = comment and mark == "<script"
        else:
            found = None
    else:
        found = RAW_ENDS[tag].search(page, at)
    return (page.find(">", found.end()) + 1 or len(page)) if found else len(page)


def text_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Text blocks and elements in page order. Unclosed, wrongly nested and cut-off tags are put up with."""
    blocks: list[Block] = []
    elements = [Element(0, 0, 0.0)]  # the page itself
    stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, number, hidden
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    state = {"links": 0, "size": 0, "anchor": 0}

    def end_block():
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], state["links"] / max(state["size"], 1)))
        pieces.clear()
        state["links"] = state["size"] = 0

    def end_element() -> str:
        tag = stack.pop()[0]
        open_tags[tag] -= 1
        return tag

    at, silent, scan = 0, "", 0
    while found := MARKUP.search(page, scan):
        scan = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if silent:
            if closing and tag == silent:
                silent, at = "", scan
            elif tag in ("script", "style") and not closing and not found[0].endswith("/>"):
                scan = raw_end(page, scan, tag)
            continue
        if found.start() > at and not stack[-1][2]:
            piece = page[at:found.start()]
            pieces.append(piece)
            state["size"] += len(piece)
            state["links"] += len(piece) * (state["anchor"] > 0)
        at = scan
        if not tag:
            continue
        if tag in SILENT:
            if not closing and not found[0].endswith("/>"):
                if tag in RAW:
                    at = scan = raw_end(page, scan, tag)
                else:
                    silent = tag
            continue
        if tag in INLINE:
            if tag == "a":
                state["anchor"] = 0 if closing else 1
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        state["anchor"] = 0
        if tag in VOID:
            continue
        if closing:
            if open_tags[tag]:
                while end_element() != tag:
                    pass
            continue
        if stack[-1][0] == "p":  # a block element ends an open paragraph
            end_element()
        if stack[-1][0] in ENDS.get(tag, ()):
            end_element()
        value, doubtful, hidden = _evidence(tag, found[3] or "", open_tags["article"] > 0)
        stack.append((tag, len(elements), hidden or stack[-1][2]))
        open_tags[tag] += 1
        elements.append(Element(stack[-2][1], len(stack) - 1, value, doubtful))
    if not silent and not stack[-1][2]:
        pieces.append(page[at:])
    end_block()
    return blocks, elements


def evidence_around(blocks: list[Block], elements: list[Element]) -> list[float]:
    """Sum of the evidence of all elements around each block.

    Where marks would leave a page without any prose, doubtful ones are dropped from the outside in, if they lie around
    fifty words of prose or more: such a form or name is around the page, not beside its content.
    """
    for _ in range(8):
        total, outermost = [0.0] * len(elements), [0] * len(elements)
        for i, e in enumerate(elements):
            # an article within the comments doesn't speak for them
            total[i] = total[e.parent] + (max(e.evidence, 0.0) if outermost[e.parent] else e.evidence)
            outermost[i] = outermost[e.parent] or (i if e.evidence >= MARKED else 0)
        around = Counter()
        for b in blocks:
            if b.is_prose:
                around[outermost[b.element]] += b.words
        wrong = max((i for i in around if elements[i].doubtful), key=around.get, default=0)
        if around[0] or around[wrong] < 50:
            break
        elements[wrong].evidence, elements[wrong].doubtful = 0.0, False
    return [total[b.element] for b in blocks]


def label_costs(block: Block, evidence: float) -> tuple[float, float]:
    """Cost of calling the block content, and of calling it boilerplate."""
    score = evidence + 4.0 * block.link_share - 0.05 * min(block.words, 40) - 0.5 * block.text.endswith((".", "!", "?"))
    return max(score, 0.0) + 0.1, max(-score, 0.0)


def nearness(left: int, right: int, elements: list[Element]) -> float:
    """Cost of labelling blocks of two elements differently: high below a common parent, low across the page."""
    apart = 0
    while left != right and apart < 100:  # from there on it hardly counts
        if elements[left].depth >= elements[right].depth:
            left = elements[left].parent
        else:
            right = elements[right].parent
        apart += 1
    return 1.5 / (1 + apart)


def minimum_cut(to_source: list[float], to_sink: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source side of a minimum cut.

    Flow is sent along shortest augmenting paths. What a node can pass straight from the
    source to the sink is sent first; only the rest needs a search.
    """
    excess = [s - min(s, t) for s, t in zip(to_source, to_sink)]
    room = [t - min(s, t) for s, t in zip(to_source, to_sink)]
    residual: list[dict[int, float]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[a].get(b, 0.0) + capacity
        residual[b][a] = residual[b].get(a, 0.0) + capacity
    while True:
        came = {i: i for i, e in enumerate(excess) if e > 1e-9}
        queue, end = deque(came), -1
        while queue and end < 0:
            node = queue.popleft()
            for other, capacity in residual[node].items():
                if capacity > 1e-9 and other not in came:
                    came[other] = node
                    if room[other] > 1e-9:
                        end = other
                        break
                    queue.append(other)
        if end < 0:
            return [i in came for i in range(len(excess))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(room[end], excess[path[-1]], *(residual[b][a] for a, b in zip(path, path[1:])))
        room[end] -= flow
        excess[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            residual[b][a] -= flow
            residual[a][b] += flow


def main_text(page: str | None) -> str:
    """Main text of one page: content blocks joined by newlines; empty for null and textless pages."""
    blocks, elements = text_blocks(page or "")
    costs = [label_costs(b, e) for b, e in zip(blocks, evidence_around(blocks, elements))]
    edges = [(i, i + 1, nearness(a.element, b.element, elements)) for i, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    content = minimum_cut([bad for _, bad in costs], [good for good, _ in costs], edges)
    return "\n".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length for every row of ``pages``.

    Pages are handled on their own, so repeated rows give repeated results; null pages have an
    empty text; other columns are ignored; an empty table gives an empty result.
    """
    def extract(ids, urls, pages):
        texts = [main_text(page) for page in pages]
        return ids, urls, texts, [len(t) for t in texts]

    return map_columns(pages.select("page_id", "url", "html"), extract, SCHEMA)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(read_columns(spark, base_dir, "pages", "page_id", "url", "html"))
