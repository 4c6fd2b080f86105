"""Derive a bitmask of semantic hints from an element's tag name and attribute tokens."""

import enum
import functools
import re


class Hint(enum.IntFlag):
    """Flags for the likely role of an element.

    The first three mark the article, in increasing order of confidence. `NAVIGATION` through
    `HIDDEN` mark boilerplate. `UNKNOWN` means that an attribute such as `class` or `id` is set but
    contains no recognised token.
    """

    CONTENT = enum.auto()
    MAIN = enum.auto()
    ARTICLE = enum.auto()
    NAVIGATION = enum.auto()
    FRAME = enum.auto()
    PROMOTION = enum.auto()
    NOTICE = enum.auto()
    DISCUSSION = enum.auto()
    CONTROL = enum.auto()
    HIDDEN = enum.auto()
    UNKNOWN = enum.auto()


LANDMARK = Hint.CONTENT | Hint.MAIN | Hint.ARTICLE
BOILERPLATE = ~(LANDMARK | Hint.UNKNOWN)

# Tags that imply an element's role.
_TAGS_BY_HINT = {
    Hint.MAIN: "main",
    Hint.ARTICLE: "article",
    Hint.NAVIGATION: "nav menu",
    Hint.FRAME: "header footer aside",
    Hint.NOTICE: "dialog",
    Hint.CONTROL: "form button select label datalist search",
    Hint.HIDDEN: "template svg canvas object video audio",
}
# Tokens commonly found in class, id and role attributes.
_TOKENS_BY_HINT = {
    Hint.CONTENT: "content post entry story article body text prose",
    Hint.MAIN: "main maincontent",
    Hint.NAVIGATION: "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination"
    " pager toolbar skip topbar",
    Hint.FRAME: "header masthead footer foot contentinfo sidebar side aside complementary widget"
    " rail",
    Hint.PROMOTION: "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor"
    " sponsored promo banner related recommended teaser share sharing social newsletter subscribe",
    Hint.NOTICE: "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay"
    " disclaimer copyright legal paywall",
    Hint.DISCUSSION: "comment comments commentlist reply replies respond responses discussion",
    Hint.CONTROL: "form search login signup button btn",
}
_OF_ELEMENT, _OF_TOKEN = (
    {word: int(hint) for hint, words in table.items() for word in words.split()}
    for table in (_TAGS_BY_HINT, _TOKENS_BY_HINT)
)
# Modifier classes such as `has-sidebar` or `tag-social` describe an element's content, not its role.
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HINT_ATTRIBUTE_NAME = re.compile(r"(?i)\b(?:class|id|role|itemprop|style|hidden)\b")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")


@functools.lru_cache(maxsize=1 << 14)
def _token_hints(value: str) -> int:
    names = [
        name
        for name in value.strip("'\"").split()
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    hints = Hint.HIDDEN.value if "hidden" in names else 0
    for word in _WORD.findall(" ".join(names)):
        hints |= _OF_TOKEN.get(word.lower(), 0)
    return hints or Hint.UNKNOWN.value * bool(names)


def extract_hints(tag: str, attributes: str) -> int:
    """Return an element's hint bitmask, given its lowercase tag name and raw attribute string."""
    hints = _OF_ELEMENT.get(tag, 0)
    if not attributes or not _HINT_ATTRIBUTE_NAME.search(attributes):
        return hints
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        # Skip heading ids, which are usually slugs of the heading text.
        if key in ("class", "role", "itemprop") or (
            key == "id" and not tag[-1].isdigit()
        ):
            hints |= _token_hints(value)
        elif (
            key == "hidden"
            or (key == "aria-hidden" and "true" in value)
            or (key == "style" and _HIDDEN_STYLE.search(value))
        ):
            hints |= Hint.HIDDEN.value
    return hints
