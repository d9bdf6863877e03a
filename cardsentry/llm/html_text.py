"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element leaves one line.  Lines of
menus, adverts and the like count as empty.  Text lengths are summed over a
window sliding over the lines: where the sum surges the main text begins,
where it dives to nothing it ends, and everything between is kept.

If a page has text in an article or main element, that element is the main
text, with all its lines: a surge would miss short lines at its beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
SURGE_CHARS = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|head)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+)>"""
    r"|<(?P<end2>/?)(?P<tag2>[a-z][a-z0-9:-]*)[^>]*>"
    r"|<[!?/][^>]*>", re.S | re.I)

# Elements that run on within a line.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Elements that may hold items of their own, and the tags before which an item without an end tag ends.
_NESTING = frozenset("article aside body dl div main ol section table td ul".split())
_OPEN_ENDED = {"li": ("li",), "dd": ("dt", "dd"), "dt": ("dt", "dd")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements, and words of class, id or role, that mark what is not the page's own text.
# "with-sidebar" or "comments-open" only tell what an element has beside its text.
_ASIDE = frozenset("nav footer aside form button select menu dialog header".split())
_ASIDE_WORD = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!with-)(?<!without-)(?<!has-)(?<!no-)"""
    r"""(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav(?:bar|igation)?|"""
    r"""newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"""
    r"""(?![a-z]|-(?:open|closed|enabled|disabled)(?![a-z]))""", re.I)


def _ends_before(skipped: str, tag: str, ends: bool, nested: int) -> bool:
    """Whether a tag ends a skipped element that has no end tag; ``nested`` counts open elements inside it."""
    if skipped == "p":
        return tag not in _INLINE and tag not in _VOID and not (tag == "p" and ends)
    return nested == 0 and skipped in _OPEN_ENDED and (tag in _NESTING if ends else tag in _OPEN_ENDED[skipped])


# Asides that hold articles of their own: comments, and teasers of other pages.
_OTHER_ARTICLES = re.compile(r"(?<![a-z])(?:comments?|disqus|related|repl(?:y|ies))(?![a-z])", re.I)


def page_lines(html: str) -> list[tuple[str, bool, bool]]:
    """The text of each block, whether it lies in an article or main element, and whether it is mostly links.

    Blocks without text leave no line, and an aside leaves one empty line.
    """
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    linked = 0
    link = False
    skipped, depth, nested = "", 0, 0
    article, seen, article_seen = 0, False, False
    wrapper = False

    def close() -> None:
        nonlocal linked
        raw = "".join(parts)
        text = " ".join((unescape(raw) if "&" in raw else raw).split())
        if text:
            lines.append((text, article > 0, 2 * linked > len(raw)))
        parts.clear()
        linked = 0

    at = 0
    for found in _MARKUP.finditer(html):
        if not skipped:
            parts.append(html[at:found.start()])
            linked += link * (found.start() - at)
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        ends = bool(found["end"] or found["end2"])
        body = tag in ("article", "main")
        if skipped:
            if body and not ends and (not seen or wrapper and tag == "article" and not article_seen):
                skipped, depth = "", 0  # an aside that was never closed, or no aside but what the article lies in
            elif _ends_before(skipped, tag, ends, nested):
                skipped, depth = "", 0
            else:
                nested += (-1 if ends else 1) * (tag in _NESTING)
                if tag == skipped:
                    depth += -1 if ends else 1
                    skipped = skipped if depth else ""
                continue
        attributes = found["attributes"] or ""
        aside = (tag in _ASIDE and not (tag == "header" and article)
                 or not body and "=" in attributes and _ASIDE_WORD.search(attributes))
        if not ends and aside and tag not in _VOID and tag not in ("html", "body"):
            close()
            lines.append(("", article > 0, False))
            skipped, depth, nested = tag, 1, 0
            wrapper = (tag not in _ASIDE or tag == "form") and not _OTHER_ARTICLES.search(attributes)
        elif tag == "a":
            link = not ends
        elif tag == "br":
            parts.append(" ")
        elif tag not in _INLINE:
            close()
            if body:
                article = max(0, article + (-1 if ends else 1))
                seen, article_seen = True, article_seen or tag == "article"
    if not skipped:
        parts.append(html[at:])
    close()
    return lines


def main_text(html: str | None) -> str:
    """The page's main text, blocks joined by an empty line; empty for null or no text."""
    lines = page_lines(html or "")
    marked = any(text and inside for text, inside, _ in lines)
    texts = [text for text, inside, _ in lines if inside] if marked else ["" if links else text for text, _, links in lines]
    size = [len(text) for text in texts]
    before = [0]
    for n in size:
        before.append(before[-1] + n)
    window = [before[min(i + WINDOW_LINES, len(size))] - before[i] for i in range(len(size))]
    surge = 1 if marked else min(SURGE_CHARS, max(window, default=0))
    kept: list[str] = []
    i = 0
    while i < len(size):
        if not size[i] or window[i] < surge:
            i += 1
            continue
        while i < len(size) and window[i]:
            if size[i]:
                kept.append(texts[i])
            i += 1
    return "\n\n".join(kept)


def extract_text(html: Column) -> Column:
    """Main text of each page of an HTML column."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return extract(html)
