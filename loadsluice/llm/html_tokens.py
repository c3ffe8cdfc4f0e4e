"""Tokenize possibly malformed HTML into a balanced stream of block tags and text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT = "open", "close", "text"
# Element roles derived from the markup.
PLAIN = ""
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
# Tags nested deeper than this only separate text blocks, which bounds recursion depth for a page.
MAX_DEPTH = 64

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes script style textarea title".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form menu nav noscript object search select svg
    template video""".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer disqus foot footer gdpr login masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    search share side sidebar signup social sponsor sponsored sponsors subscribe toolbar
    topbar""".split()
)
# These words may have a position prefix, container suffix or number: topnav, commentlist, ad2.
_COMPOUND_BOILERPLATE_WORD = re.compile(
    rf"""(?:bottom|left|main|page|right|site|sub|top)?({"|".join(sorted(BOILERPLATE_WORDS))})
    (?:area|bar|block|box|container|links|list|panel|slot|unit|widget|wrap|wrapper)?[0-9]{{0,3}}""",
    re.VERBOSE,
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HINT = re.compile(r"(?i)(?:class|id|role|style)\s*=|hidden")
_NO_HINTS = "", frozenset(), False
_HIDING_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_CONTENT_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_STATE_CLASS_SUFFIXES = ("-open", "-closed", "-enabled", "-disabled")


def tokens(html: str) -> Iterator[tuple]:
    """Yield `(OPEN, tag, class, role)`, `(TEXT, text, link_chars)` and `(CLOSE,)` tokens.

    Inline tags are stripped, character references are decoded and whitespace is collapsed. Scripts,
    styles and comments are skipped. End tags are inserted or ignored roughly as in a browser.
    """
    stack = []
    open_counts = Counter()
    text_parts = []
    link_chars = 0
    in_link = False
    for text, is_end, tag, attributes in _iter_tags(html):
        if text:
            text_parts.append(unescape(text))
            link_chars += in_link * len(text_parts[-1])
        if tag == "a":
            in_link = not is_end
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            text_parts.append(" " * (tag in ("br", "hr")))
            continue
        class_name, role = (
            _classify_element(tag, attributes, open_counts)
            if not is_end
            else ("", PLAIN)
        )
        is_block = tag in BLOCK_TAGS or not tag
        if not is_block and (
            attributes.endswith("/") or not (role or open_counts[tag])
        ):
            continue
        if block := " ".join("".join(text_parts).split()):
            yield TEXT, block, min(link_chars, len(block))
        text_parts = []
        link_chars = 0
        in_link = in_link and not is_end
        for _ in range(
            _count_closed_elements(stack, tag, is_end) if is_block or is_end else 0
        ):
            open_counts[stack.pop()] -= 1
            yield (CLOSE,)
        if not is_end and len(stack) < MAX_DEPTH + bool(role):
            stack.append(tag)
            open_counts[tag] += 1
            yield OPEN, tag, class_name, role


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. An unnamed end tag marks the end of the page."""
    pos, text_parts = 0, []
    while match := _MARKUP.search(html, pos):
        text_parts.append(html[pos : match.start()])
        pos = match.end()
        slash, tag, attributes = match.groups("")
        if (tag := tag.lower()) in NON_RENDERED_TAGS:
            if not slash:
                end_match = re.compile(rf"(?i)</{tag}[\s/>]").search(html, pos)
                pos = end_match.start() if end_match else len(html)
        elif tag:
            yield _replace_oversized_char_refs("".join(text_parts)), bool(
                slash
            ), tag, attributes
            text_parts = []
    yield _replace_oversized_char_refs("".join(text_parts) + html[pos:]), True, "", ""


def _replace_oversized_char_refs(text: str) -> str:
    """Replace oversized references with U+FFFD, as browsers do, to avoid Python's int digit limit."""
    if "&#" not in text:
        return text
    return re.sub(r"&#[0-9]{9,};?", "\ufffd", re.sub(r"&#0+(?=[0-9])", "&#", text))


def _count_closed_elements(stack: list[str], tag: str, is_end: bool) -> int:
    """Return the number of open elements that a tag closes."""
    if is_end:
        return stack[::-1].index(tag) + 1 if tag in stack else 0 if tag else len(stack)
    n_closed = 0
    implied_ends = IMPLIED_END_TAGS.get(tag, ())
    while n_closed < len(stack) and (
        stack[~n_closed] == "p" or stack[~n_closed] in implied_ends
    ):
        n_closed += 1
    return n_closed


def _classify_element(
    tag: str, attributes: str, open_counts: Counter
) -> tuple[str, str]:
    """Return an element's first class, without its numeric suffix, and its role."""
    class_name, words, is_hidden = (
        _parse_attribute_hints(tag, attributes)
        if _HINT.search(attributes)
        else _NO_HINTS
    )
    if (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or words & BOILERPLATE_WORDS
        and not open_counts["pre"]
    ):
        return class_name, FURNITURE
    if tag == "header" or "header" in words:
        is_article_header = open_counts["article"] or words & {
            "article",
            "entry",
            "post",
        }
        return class_name, PLAIN if is_article_header else HEADER
    return class_name, tag if tag in (ARTICLE, MAIN) else PLAIN


def _parse_attribute_hints(
    tag: str, attributes: str
) -> tuple[str, frozenset[str], bool]:
    """Return the first class, the words in the class, id and role attributes, and a hidden flag."""
    attr_map = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attr_map.get("class", "").split()
    hints = [name for name in classes if not name.startswith(_CONTENT_CLASS_PREFIXES)]
    hints[1:] = [name for name in hints[1:] if not name.endswith(_STATE_CLASS_SUFFIXES)]
    hints += [
        attr_map.get("role", ""),
        "" if tag in HEADINGS else attr_map.get("id", ""),
    ]
    words = frozenset(
        map(str.lower, re.findall("[A-Z]?[a-z0-9]+|[A-Z0-9]+", " ".join(hints)))
    )
    words |= {
        match[1] for match in map(_COMPOUND_BOILERPLATE_WORD.fullmatch, words) if match
    }
    is_hidden = "hidden" in attr_map or attr_map.get("aria-hidden") == "true"
    name = re.sub(r"[-_][0-9]+\Z", "", classes[0][:40]) if classes else ""
    return (
        name,
        words,
        is_hidden or bool(_HIDING_STYLE.search(attr_map.get("style", ""))),
    )
