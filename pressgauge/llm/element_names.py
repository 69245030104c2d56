"""Boilerplate heuristics based on an element's classes, id and role. Names only weight a path and never exclude it."""

import re
from enum import IntEnum

NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

# Tokens that almost always indicate boilerplate.
STRONG_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments contentinfo footer masthead nav "
    "navbar newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar topbar widget".split()
)

# Tokens that often indicate boilerplate but can also be topics, as in "side-effects" or "share-price".
BOILERPLATE_NAMES = STRONG_BOILERPLATE_NAMES | set(
    "advertising alert banner complementary consent cookie cookies copyright dialog discussion foot gdpr login menu "
    "modal navigation notice recommended related replies reply respond search share sharing side social sponsor "
    "tags".split()
)

# Layout tokens, which say nothing about an element's role.
LAYOUT_NAMES = set(
    "area articles bar block body bottom box buttons col column container content icons inline inner item items layout "
    "left links list main media panel post posts right section site slot stories text this thread tools top unit wrap "
    "wrapper".split()
)

# Two concatenated tokens, as in "commentlist".
COMPOUND_NAME_PATTERN = re.compile(
    f"({'|'.join(sorted(BOILERPLATE_NAMES))})({'|'.join(sorted(BOILERPLATE_NAMES | LAYOUT_NAMES))})"
)

# Tokens that indicate an article or part of one, as in "entry-header".
ARTICLE_NAMES = {"article", "entry", "post", "story"}

# Prefixes of classes that describe a state or topic, such as "has-sidebar" and "tag-social".
DESCRIPTIVE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "topic-", "with-")


class BoilerplateLevel(IntEnum):
    """Strength of the evidence that an element is boilerplate."""

    NONE = 0
    SLIGHT = 1
    STRONG = 2


def tokenize_names(names: str) -> frozenset[str]:
    """Split space-separated names into lowercase tokens."""
    relevant_names = (
        name for name in names.split() if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    tokens = {
        part.lower()
        for name in relevant_names
        for part in NAME_TOKEN_PATTERN.findall(name)
    }
    compounds = {
        token: match.groups()
        for token in tokens
        if (match := COMPOUND_NAME_PATTERN.fullmatch(token))
    }
    return frozenset(
        (tokens - compounds.keys() | tokens & STRONG_BOILERPLATE_NAMES).union(
            *compounds.values()
        )
    )


def classify_boilerplate(tag: str, attributes: dict[str, str]) -> BoilerplateLevel:
    """Return SLIGHT if a name has a boilerplate token, or STRONG if one is strong or all non-layout tokens are boilerplate.

    STRONG requires both signals for an article, whose classes list its topics, and a section id, which repeats its heading.
    """
    level = BoilerplateLevel.NONE
    for attribute in NAMING_ATTRIBUTES:
        for name in attributes.get(attribute, "").split():
            tokens = tokenize_names(name) - LAYOUT_NAMES
            if tokens & BOILERPLATE_NAMES:
                signals = bool(tokens & STRONG_BOILERPLATE_NAMES) + (
                    tokens <= BOILERPLATE_NAMES
                )
                min_signals = (
                    2
                    if tag == "article" or (tag, attribute) == ("section", "id")
                    else 1
                )
                level = max(
                    level,
                    (
                        BoilerplateLevel.STRONG
                        if signals >= min_signals
                        else BoilerplateLevel.SLIGHT
                    ),
                )
    return level
