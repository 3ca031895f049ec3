"""Main text of web pages by composite text density.

The page becomes a tree of its blocks.  A block's density is its characters
per tag, adjusted for the share of them in links; the block whose children
have the largest sum of densities lies at the heart of the article.  The least
density on the path from there to the body is the threshold: blocks of the
same article reach it, the page's furniture doesn't.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']+|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=>/])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

_BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead
tr ul caption""".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style noscript template textarea title iframe svg math noembed xmp".split())
# Elements that never belong to the main text, and words in class, id or role that say the same.
_FURNITURE = set("""head nav aside footer menu button select dialog object canvas audio video""".split())
_FURNITURE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer login masthead menu nav navbar navigation newsletter notice notices notification
pagination popup promo promoted promotion related replies reply search share sharing sidebar signup social sponsor sponsored
subscribe toolbar widget""".split())
# A start tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SCOPES = set("table ul ol dl div article section main body td th blockquote aside".split())


@dataclass
class Block:
    """A block element: the counts of its whole subtree, and its texts as (line number, place in the page, text)."""

    parent: int
    name: str
    doubtful: bool = False       # a form, or named like furniture
    chars: int = 0
    tags: int = 1
    link_chars: int = 0
    link_tags: int = 0
    sum: float = 0.0
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def _is_furniture(name: str, attributes: str, inside: list[str]) -> bool:
    if name in _FURNITURE or name == "header" and not {"article", "main"} & set(inside):
        return True
    return len(attributes) > 3 and name not in ("html", "body", "article", "main") and bool(_HIDDEN.search(f" {attributes}"))


def _is_doubtful(name: str, attributes: str, inside: list[str]) -> bool:
    """Whether an element is furniture unless it turns out to hold the article."""
    if name == "form":
        return True
    if len(attributes) < 4 or name in ("html", "body", "article", "main") or name in _HEADINGS:
        return False
    if name == "section" and {"article", "main"} & set(inside):
        return False
    named = " ".join(_NAMES.findall(attributes)).lower()
    return bool(_FURNITURE_WORDS.intersection(re.split(r"[^a-z]+", named)))


def blocks(page: str) -> list[Block]:
    """The page's blocks, parents before children, without scripts, styles and what is furniture by its tag.

    Doubtful elements are blocks of their own, also inline ones.
    """
    found = [Block(-1, "html")]
    open_elements: list[tuple[str, int]] = [("html", 0)]     # name, block that its text belongs to
    skipping = -1                                            # depth of the outermost element that is left out
    links = line = at = 0
    lowered = None

    def text(piece: str) -> None:
        nonlocal links
        if skipping < 0 and piece and not piece.isspace():
            block = found[open_elements[-1][1]]
            block.texts.append((line, at, piece))
            n = len(piece.strip())
            block.chars += n
            block.link_chars += n if links else 0
        elif skipping < 0 and piece:
            found[open_elements[-1][1]].texts.append((line, at, " "))

    def close(depth: int) -> None:
        nonlocal links, skipping
        links -= sum(name == "a" for name, _ in open_elements[depth:])
        del open_elements[depth:]
        if skipping >= depth:
            skipping = -1

    while match := _MARKUP.search(page, at):
        text(page[at:match.start()])
        at = match.end()
        slash, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if name in _BLOCKS:
            line += 1
        if slash:
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in _BLOCKS:
            ended = _ENDS.get(name, set())
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i][0] in ended or open_elements[i][0] == "p":
                    close(i)
                    break
                if open_elements[i][0] in _SCOPES:
                    break
        if name in _RAW:
            lowered = lowered or page.lower()
            end = lowered.find(f"</{name}", at) if len(lowered) == len(page) else -1
            if end < 0:
                closing = re.compile(f"</{name}", re.I).search(page, at)
                end = closing.start() if closing else len(page)
            at = end
            continue
        owner = open_elements[-1][1]
        if skipping < 0:
            inside = [n for n, _ in open_elements]
            if _is_furniture(name, attributes, inside):
                if name in _EMPTY:
                    continue
                skipping = len(open_elements)
            elif name not in _EMPTY and ((doubtful := _is_doubtful(name, attributes, inside)) or name in _BLOCKS):
                found.append(Block(owner, name, doubtful, link_tags=int(name == "a")))
                owner = len(found) - 1
            else:
                found[owner].tags += 1
                found[owner].link_tags += name == "a"
                if name == "br":
                    found[owner].texts.append((line, at, " "))
        if name not in _EMPTY:
            open_elements.append((name, owner))
            links += name == "a"
    text(page[at:])
    return found


def density(block: Block, body: Block) -> float:
    """Characters per tag, lowered by a logarithm whose base grows with the share of characters in links.

    The base is e at least, also for blocks without links on pages without any.
    """
    if not block.chars:
        return 0.0
    plain = max(1, block.chars - block.link_chars)
    base = math.log(block.chars / plain * block.link_chars + body.link_chars / max(1, body.chars) * block.chars + math.e)
    ratio = block.chars / max(1, block.link_chars) * block.tags / max(1, block.link_tags)
    return block.chars / block.tags * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0)


def _add_up(found: list[Block]) -> list[float]:
    """Counts of whole subtrees and sums of the children's densities; returns the density of every block."""
    for block in found:
        # Text that stands directly in a block counts like a child with one tag.
        block.sum = block.chars * math.log(max(1, block.chars)) if not block.link_chars else 0.0
    for block in reversed(found[1:]):
        parent = found[block.parent]
        parent.chars += block.chars
        parent.tags += block.tags
        parent.link_chars += block.link_chars
        parent.link_tags += block.link_tags
    densities = [density(block, found[0]) for block in found]
    for block, own in zip(found[1:], densities[1:]):
        found[block.parent].sum += own
    return densities


def without_furniture(found: list[Block]) -> list[Block]:
    """The blocks without doubtful elements, except those that hold the page's article.

    A doubtful element wraps the page if it has more text than all that stands
    outside such elements, and hardly any of that comes before it, or it has
    the page's article or title.  Comments, which may also be long, follow the
    text.  With an article or main element outside there is no wrapper.
    Elements inside a wrapper are judged in the same way.
    """
    left_out = {i for i, block in enumerate(found) if block.doubtful}
    while left_out:
        outer = [-1] * len(found)                            # outermost doubtful element around each block
        plain, names = {-1: 0}, {-1: set()}
        before = {}
        for i, block in enumerate(found):
            outer[i] = outer[block.parent] if i else -1
            if outer[i] < 0 and i in left_out:
                outer[i], before[i], plain[i], names[i] = i, plain[-1], 0, set()
            plain[outer[i]] += block.chars - block.link_chars
            names[outer[i]].add(block.name)
        most = max(before, key=lambda i: (plain[i], -i))
        titled = "h1" not in names[-1] and names[most] & {"article", "main", "h1"}
        if {"article", "main"} & names[-1] or plain[most] <= plain[-1] or not (titled or 20 * before[most] < plain[most]):
            break
        left_out.remove(most)
    place, kept = {-1: -1}, []
    for i, block in enumerate(found):
        if i not in left_out and block.parent in place:
            place[i] = len(kept)
            block.parent = place[block.parent]
            kept.append(block)
    return kept


def main_text(page: str | None) -> str:
    """The article of a page: references decoded, one line for each block, white space inside a block made one space."""
    if not page:
        return ""
    found = without_furniture(blocks(page))
    densities = _add_up(found)
    heart = max(range(len(found)), key=lambda i: (found[i].sum, -i))
    # The path from the heart to the body gives the threshold; an article or main element on it is taken whole.
    path = [heart]
    while found[path[-1]].parent >= 0:
        path.append(found[path[-1]].parent)
    threshold = min(densities[i] for i in path)

    def belongs(i: int) -> bool:
        # Sections of one article differ in length, so one with several elements may also match the heart by its sum.
        return densities[i] >= threshold > 0 or found[i].tags > 2 and found[i].sum >= found[heart].sum / 4 > 0

    marked = [i for i in path if found[i].name in ("article", "main")][-1:]
    if marked:
        marked += [i for i, block in enumerate(found) if block.name == "article" and i not in path
                   and block.parent == found[marked[0]].parent and belongs(i)]
    else:
        # Articles below the heart that hold most of its text are the main text without what stands beside them.
        inside, within = [], [False] * len(found)
        for i, block in enumerate(found):
            within[i] = i == heart or block.parent >= 0 and within[block.parent] and block.parent not in inside
            if within[i] and block.name in ("article", "main"):
                inside.append(i)
        if 2 * sum(found[i].chars for i in inside) > found[heart].chars:
            marked = inside
    taken = [False] * len(found)
    for i, block in enumerate(found):
        above = block.parent >= 0 and taken[block.parent]
        taken[i] = above or (i in marked if marked else i in path[:1] or (i not in path and belongs(i)))
    if not marked:
        # Texts directly on the path, and headings beside it below the body, belong to the article as well.
        for i, block in enumerate(found):
            if i in path[1:] and densities[i] > 0 or block.name in _HEADINGS and block.parent in path[:-1]:
                taken[i] = True
    lines: dict[int, list[str]] = {}
    for line, _, piece in sorted((x for block, own in zip(found, taken) if own for x in block.texts), key=lambda x: x[:2]):
        lines.setdefault(line, []).append(piece)
    made = (" ".join(html.unescape("".join(lines[line])).split()) for line in sorted(lines))
    return "\n".join(line for line in made if line)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text and n_chars, its code points.

    A null or empty html, or one without main text, gives an empty text.
    Broken markup is read like a browser does: open elements end with their
    parents, and an end tag without a start is ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    types = {name: pages.schema[name].dataType.simpleString() for name in ("page_id", "url")}
    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        run, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
