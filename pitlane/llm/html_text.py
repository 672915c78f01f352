"""Main text of web pages by two-pass block rules.

A page is cut into blocks at its block-level tags.  The first pass decides what
it can: blocks inside menus, footers, adverts, forms, comments and the like, or
made of links, are boilerplate; long blocks rich in stop words are text.  Short
blocks, headings and long blocks with few stop words and few links stay open.  The
second pass gives each open block the label of its nearest decided neighbours;
inside the page's article it takes boilerplate on both sides to drop one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pitlane.llm.batches import map_batches
from pitlane.sources.tables import read_table

# Frequent function words of the languages served; a text block is rich in them.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he her his in is it its not of on or she that the their they
this to was we were which will with you
au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous par pas pour qui que
sa se ses son sont sur un une vous
aber als auch auf aus bei das dem den der die ein eine einem einen er es für hat ich im ist mit nach nicht
sich sie sind und von vor war wie wir zu zum zur
al como con del el ella era esta este ha las lo los más muy no nos o para pero por su sus también y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre search section summary table tbody td tfoot th
thead title tr ul
""".split())
UNSEEN_TAGS = frozenset("script style noscript template svg iframe textarea select object canvas math".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog search head title button fieldset".split())
ARTICLE_TAGS = frozenset(("article", "main"))
FRAME_TAGS = frozenset("form fieldset header div section table tbody tr td center ul ol li".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A tag's beginning, and what may stand between it and its end.
_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][a-zA-Z0-9-]*))")
_INSIDE = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_BOILERPLATE_NAME = re.compile(
    r"(?:^|[_-])(?:ads?|adverts?|advertisements?|sponsored|promo|banner|sidebar|side-?nav|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|masthead|site-?header|page-?header|comments?|disqus|replies|cookies?|consent|notice|alert|"
    r"popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|toolbar|"
    r"pagination|pager|complementary|contentinfo|search)(?:$|[_-])", re.IGNORECASE)
# Names that tell what a page has or lacks, as in "no-sidebar", not what the element is.
_ABOUT_PAGE = re.compile(r"(?:no|has|have|with|without|not|hide|show)[_-]", re.IGNORECASE)
_COMMENT_NAMES = re.compile(r"\b(?:comment|reply|replies|disqus)", re.IGNORECASE)
_HIDING_STYLE = re.compile(r"\b(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")

LONG_BLOCK, SHORT_BLOCK = 200, 70
MANY_STOP_WORDS, FEW_STOP_WORDS, MANY_LINKS, FEW_LINKS = 0.30, 0.15, 0.5, 0.2


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): one or two or bare for name, one, two, bare in _ATTRIBUTE.findall(text)}


def _names(attributes: dict[str, str]) -> list[str]:
    return " ".join(attributes.get(name, "") for name in ("class", "id", "role")).split()


def _marked_unwanted(attributes: dict[str, str]) -> bool:
    """Whether a tag's names mark it as page furniture, or it is hidden."""
    return (any(_BOILERPLATE_NAME.search(name) and not _ABOUT_PAGE.match(name) for name in _names(attributes))
            or attributes.get("hidden", "false").lower() != "false" or attributes.get("aria-hidden", "").lower() == "true"
            or bool(_HIDING_STYLE.search(attributes.get("style", ""))))


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    linked: int          # characters in links
    furniture: int       # the outermost menu, footer, advert, ... around it, counted from 1; 0: none; -1: a marked paragraph
    nested: bool         # whether there is furniture inside that furniture around it
    article: bool        # in an article or <main>
    heading: bool


class _Open(NamedTuple):
    tag: str
    furniture: int
    nested: bool
    article: bool


def blocks_of(page: str) -> tuple[list[Block], set[int]]:
    """The text blocks in page order, and the furniture that may turn out to be the whole page's frame.

    Takes time in proportion to the page, also if tags or quotes are never closed.
    """
    found: list[Block] = []
    held: list[str] = []
    linked, furniture, frames = 0, 0, set()
    open_tags, counts = [_Open("", 0, False, False)], Counter()
    in_link, unwanted_paragraph, quotes = False, False, True
    at, size = 0, len(page)

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            piece = html.unescape(piece)
            held.append(piece)
            if in_link:
                linked += len(piece.strip())

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            around = open_tags[-1]
            found.append(Block(text, linked, around.furniture or -unwanted_paragraph, around.nested or unwanted_paragraph,
                               around.article, around.tag in HEADING_TAGS))
        held.clear()
        linked = 0

    def end_of_tag(start: int) -> int:
        """Where the tag's ``>`` is.  If quotes hide it once, they are not to be trusted on this page."""
        nonlocal quotes
        if quotes:
            end = _INSIDE.match(page, start).end()
            if page[end:end + 1] == ">":
                return end
            quotes = False
        return page.find(">", start)

    while at < size:
        token = _TAG.search(page, at)
        if token is None:
            break
        add(page[at:token.start()])
        at = token.end()
        if token[1]:
            end = page.find("-->", at)
            at = end + 3 if end >= 0 else size
            continue
        end = end_of_tag(at)
        if end < 0:  # no tag ends after this one
            at = token.start()
            break
        text, at = page[at:end], end + 1
        if token[3] is None:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag in UNSEEN_TAGS and not closing:
            if not text.endswith("/"):
                ending = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = ending.end() if ending else size
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            held.append(" ")
        elif tag in BLOCK_TAGS or tag == "button":
            close()
            in_link = False
            attributes = _attributes(text) if text and not closing else {}
            if tag != "button":
                unwanted_paragraph = tag == "p" and bool(attributes) and _marked_unwanted(attributes)
            if tag in ("p", "hr"):
                continue
            if closing:
                while counts[tag]:
                    last = open_tags.pop().tag
                    counts[last] -= 1
                    if last == tag:
                        break
                continue
            if tag in ("li", "tr", "td", "th", "dt", "dd") and open_tags[-1].tag == tag:
                open_tags.pop()
                counts[tag] -= 1
            around = open_tags[-1]
            bad = (tag in BOILERPLATE_TAGS or tag == "header" and not around.article
                   or tag not in ("html", "body", "main", "article") and bool(attributes) and _marked_unwanted(attributes)
                   or tag == "article" and any(map(_COMMENT_NAMES.search, _names(attributes))))
            if bad and not around.furniture:
                furniture += 1
                if tag in FRAME_TAGS and not any(map(_COMMENT_NAMES.search, _names(attributes))):
                    frames.add(furniture)
            open_tags.append(_Open(tag, around.furniture or furniture * bad, around.nested or bad and around.furniture > 0,
                                   around.article or tag in ARTICLE_TAGS))
            counts[tag] += 1
    add(page[at:])
    close()
    return found, frames


def _decide(block: Block) -> bool | None:
    """First pass, outside page furniture: text (True), boilerplate (False) or open (None)."""
    text, linked = block.text, block.linked
    if linked > MANY_LINKS * len(text):
        return None if block.heading else False
    if len(text) < SHORT_BLOCK:
        return None
    found = _WORD.findall(text.lower())
    density = sum(word in STOP_WORDS for word in found) / max(len(found), 1)
    if density >= MANY_STOP_WORDS or density >= FEW_STOP_WORDS and len(text) >= LONG_BLOCK:
        return True
    return False if density < FEW_STOP_WORDS and linked > FEW_LINKS * len(text) else None


def _frame_of_article(blocks: list[Block], frames: set[int]) -> int | None:
    """On a page without text outside its furniture: the furniture that frames an article, not just a notice."""
    texts, marked = Counter(), set()
    for block in blocks:
        if block.furniture in frames and not block.nested:
            if _decide(block):
                texts[block.furniture] += 1
            if block.article:
                marked.add(block.furniture)
    fitting = [(n, frame) for frame, n in texts.items() if n > 1 or frame in marked]
    return max(fitting)[1] if fitting else None


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    An open block takes the label both nearest decided neighbours share; between
    text and boilerplate the nearer one decides, and a tie goes to text, as does a
    page on which nothing is decided.  In an article a block between the two is
    text.  Menus, footers and other furniture are left out first: where they end
    says nothing about the block next to them.  A form or a named element around the
    whole article is no furniture.
    """
    found, frames = blocks_of(page or "")
    blocks = [block for block in found if not block.furniture]
    labels = [_decide(block) for block in blocks]
    if frames and True not in labels:
        frame = _frame_of_article(found, frames)
        blocks = [block for block in found if not block.furniture or block.furniture == frame and not block.nested]
        labels = [_decide(block) for block in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        label = labels[i]
        if label is None:
            while after < len(decided) and decided[after] < i:
                after += 1
            near = [(abs(i - k), not labels[k]) for k in decided[max(after - 1, 0):after + 1]]
            if block.article:
                label = len(near) < 2 or not all(boilerplate for _, boilerplate in near)
            else:
                label = not near or not min(near)[1]
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` for each row of ``pages`` (page_id, url, html).

    A null or empty page gives an empty text; repeated rows give repeated
    results; extra columns are ignored.
    """
    def extract(batch):
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        yield [batch.column("page_id"), batch.column("url"), texts, [len(text) for text in texts]]

    return map_batches(pages.select("page_id", "url", "html"), extract,
                       "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(read_table(spark, tables, "pages"))
