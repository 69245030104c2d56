"""Locate a page's article from its headline, since many pages have no element that marks the article."""

from collections import Counter
from itertools import pairwise

from pressgauge.llm.element_names import BoilerplateLevel
from pressgauge.llm.tag_paths import HEADING_TAGS, ROOT_TAGS, Block, Page, Path

# Minimum prose length of an article, relative to the page's longest container. Shorter text is a byline or tagline.
MIN_PROSE_SHARE = 1 / 3


def find_article_root(page: Page, readable: dict[Path, list[Block]]) -> Path:
    """Return the innermost path containing a headline and substantial prose, or the page root if there is none.

    Clears the boilerplate flags of the article's wrappers and of a header directly followed by its text. An article
    inside likely boilerplate, or outside the semantically tagged content, must be at least as long as any container.
    """
    lengths = {
        path: _mean_prose_length(blocks)
        for path, blocks in readable.items()
        if path.tag not in HEADING_TAGS
    }
    boilerplate = page.within(_is_likely_boilerplate)
    max_length = max(
        (length for path, length in lengths.items() if path not in boilerplate),
        default=1,
    )
    max_semantic_tags = max(
        (_count_semantic_tags(path) for path in lengths if path not in boilerplate),
        default=0,
    )
    subtree_lengths = Counter(lengths)
    for path in reversed(page.paths[1:]):
        subtree_lengths[path.parent] += (
            0 if _is_likely_boilerplate(path) else subtree_lengths[path]
        )

    def is_article_candidate(path: Path) -> bool:
        is_fragment = "header" in path.words or (
            path.parent.in_article and path.tag != "article"
        )
        penalty = (path in boilerplate) + (
            _count_semantic_tags(path) < max_semantic_tags
        )
        if (
            is_fragment
            or penalty > 1
            or _is_likely_boilerplate(path)
            or path.tag in ROOT_TAGS
        ):
            return False
        return subtree_lengths[path] >= (1 if penalty else MIN_PROSE_SHARE) * max_length

    root = page.paths[0]
    nearest_candidate = {root: root}
    for path in page.paths[1:]:
        nearest_candidate[path] = (
            path if is_article_candidate(path) else nearest_candidate[path.parent]
        )
    headlines = {nearest_candidate[path]: path for path in readable if path.tag == "h1"}
    ancestors = set()
    for path in reversed(page.paths):
        if path in headlines or path in ancestors:
            ancestors.add(path.parent)
    innermost = (path for path in headlines if path not in ancestors)
    article = max(
        innermost,
        key=lambda path: (path.in_main, path not in boilerplate, subtree_lengths[path]),
        default=root,
    )

    if article is not root:
        article.clear_wrappers()
        next_path = next(
            (
                after.path
                for block, after in pairwise(page.blocks)
                if block.path is headlines[article]
            ),
            None,
        )
        if next_path in lengths and next_path not in page.within(
            _is_likely_boilerplate
        ):
            headlines[article].clear_wrappers()
    return article


def _mean_prose_length(blocks: list[Block]) -> float:
    return sum(len(block.text) - block.link_length for block in blocks) / len(
        {block.holder for block in blocks}
    )


def _count_semantic_tags(path: Path) -> int:
    return path.in_main + path.in_article


def _is_likely_boilerplate(path: Path) -> bool:
    return path.doubt == BoilerplateLevel.STRONG
