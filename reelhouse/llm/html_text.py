"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass decides what
it can: blocks in menus, adverts, forms and similar parts are bad, as are
blocks that are mostly links; long blocks with a running text's share of stop
words are good. An article element that holds much of the page's text speaks
for its blocks, which then need neither length nor stop words; a teaser does
not. Short blocks without such signs stay open, and in the second pass take
the label of the nearest decided neighbour. Stop words are known for a few
languages; where a page's text has next to none, length alone speaks for a block.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a declaration, or a tag with its attributes (quoted values may hold ">").
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.DOTALL)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "annotation", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
          "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
          "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
          "thead", "tr", "ul"}
CELLS = {"br", "td", "th", "option"}
# A new one of these ends an open one of those, unless the list or table that it belongs to is a new one.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "option": ({"option"}, {"select"})}
# Parts that an id can name. Elsewhere it is the target of a link.
NAMED_BY_ID = {"div", "ul", "ol", "table", "section"}
FRAME = {"nav", "menu", "footer", "aside", "button", "select", "dialog", "fieldset", "head"}
FRAME_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|legal|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup"
    r"|social|sponsor\w*|subscribe|toolbar|widgets?")
# Words that say nothing about what a part holds, and words that tell of a part elsewhere on the page.
PLAIN = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "form", "inner", "item", "items", "left",
         "links", "list", "main", "overlay", "posts", "primary", "right", "secondary", "section", "site", "top", "wrap", "wrapper"}
MODIFIERS = {"has", "have", "hide", "is", "no", "not", "show", "sticky", "with", "without"}

STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to "
    "was we were which will with you "
    "als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht noch sich sie sind und "
    "von war wie wir zu "
    "au aux avec ce ces dans de du elle en est et il je la le les leur mais ne nous ou par pas plus pour qu que qui sa se son "
    "sont sur un une vous "
    "al como con del el ella esta este fue ha las lo los más me no para pero por se sin su sus una y yo".split())

COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright)\s*(?:©|\(c\)|\d{4})|©|.*\ball rights reserved\b", re.IGNORECASE)

LONG, SHORT = 200, 70
# An article counts from this part of the largest one's text, or of the text outside articles.
MUCH = 0.25
ENOUGH_STOP_WORDS, MOSTLY_LINKS = 0.25, 0.5
# With fewer stop words in all, a page is in none of their languages.
FEW_STOP_WORDS = 0.1


class Place(NamedTuple):
    """Where in the page a text lies: in a part framed by its tag; in one that
    only its name (or a form) frames; in which article or main element; in
    which such element that began inside a part framed by name."""
    framed: bool = False
    named: bool = False
    article: int = 0
    nested: int = 0


@lru_cache(10_000)
def names_frame(names: str) -> bool:
    """Whether one of the class names, as a whole, means a part of the frame."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[-_]+", name) if w and not w.isdigit()]
        if not words or MODIFIERS.intersection(words):
            continue
        known = [bool(FRAME_WORD.fullmatch(w)) for w in words]
        # The last word says what a part is, but any part can be some kit's widget.
        if (known[-1] and not words[-1].startswith("widget")) or (
                any(known) and all(k or w in PLAIN for k, w in zip(known, words))):
            return True
    return False


def blocks_of(html: str) -> list[tuple[str, Place, float]]:
    """Text, place and share of linked characters of each block with text."""
    out, held, linked, at, articles = [], [], 0, 0, 0
    # Open elements: name, place, in a link.
    stack: list[tuple[str, Place, bool]] = [("", Place(), False)]

    def close() -> None:
        nonlocal held, linked
        text = " ".join("".join(held).split())
        if text:
            out.append((text, stack[-1][1], linked / len(text)))
        held, linked = [], 0

    def take(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        held.append(text)
        if stack[-1][2]:
            linked += len(text.strip())

    def end_open(name: str) -> None:
        """End the elements that browsers end before a new one of this name."""
        ended, within = ENDS.get(name, ((), ()))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in ended or (stack[depth][0] == "p" and name in BLOCKS):
                del stack[depth:]
            elif stack[depth][0] in within or (not ended and stack[depth][0] in BLOCKS):
                break

    while found := TAG.search(html, at):
        take(html[at:found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if name in BLOCKS:
            close()
        elif name in CELLS:
            held.append(" ")
        if found[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name and name not in VOID and not found[3].endswith("/"):
            if name in BLOCKS or name in ENDS:
                end_open(name)
            _, (framed, named, article, nested), link = stack[-1]
            if name in ("article", "main"):
                articles += 1
                article, named, nested = articles, False, articles if named else nested
            elif name not in ("html", "body"):
                framed = framed or name in FRAME or (name == "header" and not article)
                by_id = name in NAMED_BY_ID and not (name == "section" and article)
                names = ["".join(x[1:]) for x in NAMES.findall(found[3]) if by_id or x[0].lower() != "id"]
                named = named or name == "form" or names_frame(" ".join(names))
            stack.append((name, Place(framed, named, article, nested), link or name == "a"))
    take(html[at:])
    close()
    return out


def stop_words(text: str) -> tuple[int, int]:
    """How many of a text's words are stop words, and how many it has."""
    words = text.lower().split()
    return sum(w.strip(".,;:!?") in STOP_WORDS for w in words), len(words)


def first_labels(blocks: list[tuple[str, Place, float]], ignore_names: bool) -> list[bool | None]:
    """Good, bad or open, for each block."""
    # An article in a part framed by name is the page's own if it outweighs all text outside such parts.
    sizes: Counter[int] = Counter()
    for text, place, links in blocks:
        if not place.framed and not place.named and links <= MOSTLY_LINKS:
            sizes[place.nested] += len(text)
    own = {0, *(x for x, size in sizes.most_common(1) if size > sizes[0])}
    bad = [place.framed or links > MOSTLY_LINKS or (not ignore_names and (place.named or place.nested not in own))
           for _, place, links in blocks]
    articles: Counter[int] = Counter()
    for (text, place, _), out in zip(blocks, bad):
        if not out:
            articles[place.article] += len(text)
    enough = MUCH * max(articles.values(), default=0)
    counts = [(0, 0) if out else stop_words(text) for (text, *_), out in zip(blocks, bad)]
    known = sum(n for n, _ in counts) >= FEW_STOP_WORDS * sum(n for _, n in counts)
    labels: list[bool | None] = []
    for (text, place, links), out, (stops, words) in zip(blocks, bad, counts):
        if out:
            labels.append(False)
        elif place.article and articles[place.article] >= enough:
            labels.append(True)
        elif len(text) < LONG and COPYRIGHT.match(text):
            labels.append(False)
        elif known:
            running = len(text) >= SHORT and stops >= ENOUGH_STOP_WORDS * words
            labels.append(True if running else False if len(text) >= LONG and links else None)
        else:
            # Scripts without spaces say as much in a third of the letters.
            labels.append(True if len(text) >= (SHORT if len(text) < 15 * words else SHORT // 3) else None)
    if True not in labels and sum(len(text) for (text, *_), label in zip(blocks, labels) if label is None) >= LONG:
        # Nothing but short blocks, as in a list of ingredients.
        labels = [label is None for label in labels]
    return labels


def main_text(html: str | None) -> str:
    """The good blocks in page order, one per line; empty if there are none."""
    blocks = blocks_of(html or "")
    labels = first_labels(blocks, False)
    if True not in labels:
        # All text lies in parts framed by name, so a name misled.
        labels = first_labels(blocks, True)
    # Distance to, and label of, the nearest decided block on either side.
    nearest: list[tuple[int, bool]] = [(len(labels), False)] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        distance, label = len(labels), False
        for k in order:
            distance, label = (0, labels[k]) if labels[k] is not None else (distance + 1, label)
            # At equal distance the good neighbour wins.
            nearest[k] = min(nearest[k], (distance, label), key=lambda x: (x[0], not x[1]))
    return "\n".join(text for (text, *_), (_, good) in zip(blocks, nearest) if good)


def extracted_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` (the main text, empty if the
    page has none or is null) and ``n_chars``. Each page is read by itself,
    so null ids and repeated rows are kept, and other columns are ignored."""
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in html], dtype="object")

    return (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         text(F.col(html_col).cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
