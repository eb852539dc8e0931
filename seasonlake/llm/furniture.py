"""Markup heuristics for detecting boilerplate HTML elements, such as menus."""

import re
from collections.abc import Mapping
from enum import IntEnum
from functools import lru_cache

# Tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Keywords for boilerplate whose text varies like an article's and can't be detected statistically.
_DYNAMIC_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement comment comments footer promo replies sidebar sponsor
    sponsored widget""".split()
)
# Keywords for boilerplate that is mostly links or repeats across many pages.
_STATIC_BOILERPLATE_WORDS = frozenset(
    """banner breadcrumb breadcrumbs consent cookie cookies header masthead menu modal nav navbar
    navigation newsletter notice pagination popup related share social subscribe""".split()
)
# Words that only describe an element's position or layout.
_LAYOUT_WORDS = frozenset(
    """area articles banner bar block body bottom box buttons container content form inner item left
    links list outer panel posts right section slot stories text thread top unit wrap
    wrapper""".split()
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers describe an element's neighbors ("has-sidebar") or topic ("tag-cookies"), not its role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|topic|with|without)[-_]\S*"
)


class BoilerplateSignal(IntEnum):
    """How strongly the markup indicates boilerplate. Only ``DECLARED`` needs no further evidence."""

    NONE = 0
    # A class or id contains a boilerplate keyword but ends in another word, e.g. "social-impact".
    HINTED = 1
    # A class or id indicates static boilerplate, e.g. "share-buttons".
    NAMED = 2
    # A boilerplate tag or role, or a class or id for dynamic boilerplate, e.g. "reader-comments".
    DECLARED = 3


def classify_element(tag: str, attributes: Mapping[str, str]) -> BoilerplateSignal:
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    ):
        return BoilerplateSignal.DECLARED
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    return max(map(_classify_name, names), default=BoilerplateSignal.NONE)


@lru_cache(maxsize=4_096)
def _classify_name(name: str) -> BoilerplateSignal:
    words = [
        word.lower() for word in _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", name))
    ]
    last_keyword = ([word for word in words if word not in _LAYOUT_WORDS] or words)[-1:]
    if not _DYNAMIC_BOILERPLATE_WORDS.isdisjoint(last_keyword):
        return BoilerplateSignal.DECLARED
    if not _STATIC_BOILERPLATE_WORDS.isdisjoint(last_keyword):
        return BoilerplateSignal.NAMED
    return (
        BoilerplateSignal.NONE
        if (_DYNAMIC_BOILERPLATE_WORDS | _STATIC_BOILERPLATE_WORDS).isdisjoint(words)
        else BoilerplateSignal.HINTED
    )
