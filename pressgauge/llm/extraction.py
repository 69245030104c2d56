"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share a tag path, and that path has far more text and punctuation per container than those
of menus, notices or comments (Wu, Li, Hu and Wu, 2013). Scoring paths rather than individual blocks keeps even a
one-word paragraph with its article. Pages are processed independently, without a shuffle.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import dropwhile
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName
from pressgauge.llm.columns import to_utf8_bytes
from pressgauge.llm.element_names import ARTICLE_NAMES, BoilerplateLevel
from pressgauge.llm.headlines import find_article_root
from pressgauge.llm.tag_paths import (
    HEADING_TAGS,
    PROSE_TAGS,
    ROOT_TAGS,
    Block,
    Page,
    Path,
)

# Sentence and clause punctuation in Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION_PATTERN = re.compile("[.,;:!?…،؛؟।。、，；：！？]")

# Maximum number of blocks in a paragraph wrapper (div) or a table data cell (td).
CELL_BLOCKS = {"div": 1, "td": 2}


@dataclass(frozen=True)
class PathRatioSettings:
    """Thresholds and weights for scoring tag paths.

    A path is content if its combined score reaches ``threshold`` times the page's top score; a headline just outside
    the article only needs ``headline_threshold``. Smoothing propagates a path's ratios to its neighbours in the path
    tree: without decay between the paragraphs, headings, lists and tables of one container, scaled by ``article_decay``
    per edge inside an article element, and by ``decay`` per edge elsewhere. If the page marks up its main content, text
    outside it is weighted by ``outside_weight``; text outside the element that starts with the headline is weighted by
    ``unheaded_weight``. ``doubt_weights`` holds one weight per ``BoilerplateLevel``, applied to both an element's own
    text and the scores propagated to it. A path whose link density exceeds ``max_link_share`` has no ratios of its own,
    and counts as content only where it appears within the article's text.
    """

    threshold: float = 0.5
    headline_threshold: float = 0.05
    decay: float = 0.25
    article_decay: float = 0.85
    outside_weight: float = 0.05
    unheaded_weight: float = 0.25
    doubt_weights: tuple[float, float, float] = (1.0, 0.9, 0.03)
    max_link_share: float = 0.5


def extract_main_text(
    pages: DataFrame,
    html: ColumnOrName = "html",
    settings: PathRatioSettings = PathRatioSettings(),
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, one per line, decoded and whitespace-normalised.

    A line break element ends a block. The text is empty for null, empty and boilerplate-only pages. Malformed markup
    and pages of any length or depth are parsed in full, and paths with tied scores are treated equally.
    """

    @F.arrow_udf("string")
    def extract_texts(sources: pa.Array) -> pa.Array:
        decoded = (
            source.as_py().decode("utf-8-sig", errors="replace") for source in sources
        )
        return pa.array(
            [extract_page_text(source, settings) for source in decoded], pa.string()
        )

    return pages.withColumn("text", extract_texts(to_utf8_bytes(html)))


def extract_page_text(
    source: str, settings: PathRatioSettings = PathRatioSettings()
) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(source)
    text_paths, link_lists = _find_candidate_paths(page, settings)
    article_root = find_article_root(page, text_paths)
    article_paths = page.within(lambda path: path is article_root)
    decays = _compute_decay_factors(
        page, article_paths if article_root.words & ARTICLE_NAMES else set(), settings
    )
    lengths, punctuation = (
        _smooth_path_scores(ratios, decays)
        for ratios in _compute_path_ratios(page, text_paths, article_paths, settings)
    )
    scores = {
        path: sqrt(lengths[path] * punctuation[path])
        for path in (*text_paths, *link_lists)
    }

    max_score = max(map(scores.get, text_paths), default=0.0)
    content_paths = {
        path for path in text_paths if scores[path] >= settings.threshold * max_score
    }
    headline = max(
        (path for path in text_paths if path.tag == "h1"), key=scores.get, default=None
    )
    if headline and scores[headline] >= settings.headline_threshold * max_score:
        content_paths.add(headline)
    candidate_lists = {
        path for path in link_lists if scores[path] >= settings.threshold * max_score
    }
    selected_paths = content_paths | _find_in_content_link_lists(
        candidate_lists, content_paths, decays
    )
    trimmed_blocks = dropwhile(
        lambda block: block.path not in content_paths, page.blocks
    )
    return "\n".join(
        block.text for block in trimmed_blocks if block.path in selected_paths
    )


def _find_candidate_paths(
    page: Page, settings: PathRatioSettings
) -> tuple[dict[Path, list[Block]], set[Path]]:
    """Split the paths outside boilerplate elements into text paths, mapped to their blocks, and link lists."""
    excluded = page.within(lambda path: path.furniture)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        if block.path not in excluded:
            blocks_by_path[block.path].append(block)

    def is_link_list(path: Path) -> bool:
        link_length, length = (
            sum(sizes)
            for sizes in zip(
                *((b.link_length, len(b.text)) for b in blocks_by_path[path])
            )
        )
        return link_length > settings.max_link_share * length and not (
            path.in_main and path.tag in HEADING_TAGS | {"p"}
        )

    link_lists = set(filter(is_link_list, blocks_by_path))
    return {
        path: blocks
        for path, blocks in blocks_by_path.items()
        if path not in link_lists
    }, link_lists


def _compute_path_ratios(
    page: Page,
    text_paths: dict[Path, list[Block]],
    article_paths: set[Path],
    settings: PathRatioSettings,
) -> list[dict]:
    """Compute each path's weighted text length and punctuation count per container. A block end counts as punctuation."""
    levels = {None: BoilerplateLevel.NONE}
    for path in page.paths:
        levels[path] = max(levels[path.parent], path.doubt)
    has_main = any(
        path.in_main
        and path in article_paths
        and levels[path] < BoilerplateLevel.STRONG
        for path in text_paths
    )
    lengths, punctuation = {}, {}
    for path, blocks in text_paths.items():
        weight = settings.outside_weight if has_main and not path.in_main else 1.0
        weight *= (
            1.0 if path in article_paths else settings.unheaded_weight
        ) * settings.doubt_weights[levels[path]]
        weight /= len({block.holder for block in blocks})
        lengths[path] = weight * sum(
            len(block.text) - block.link_length for block in blocks
        )
        punctuation[path] = weight * sum(
            1 + len(PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
        )
    return [lengths, punctuation]


def _find_in_content_link_lists(
    link_lists: set[Path], content_paths: set[Path], decays: dict[Path, float]
) -> set[Path]:
    """Return the link lists in a non-root container that is part of an article or holds content paragraphs."""
    containers = {}
    for path, decay in decays.items():
        containers[path] = (
            containers.get(path.parent, path.parent)
            if decay == 1 and path.tag != "div"
            else path
        )
    content_containers = {
        containers.get(path) for path in content_paths if path.tag not in HEADING_TAGS
    }
    content_containers |= {
        path
        for path in decays
        if path.in_article and path.tag in ("article", "section")
    }
    return {
        path
        for path in link_lists
        if (container := containers.get(path, path)) in content_containers
        and container.tag not in ROOT_TAGS
    }


def _compute_decay_factors(
    page: Page, named_article_paths: set[Path], settings: PathRatioSettings
) -> dict[Path, float]:
    """Compute the decay factor for the edge between each path and its parent, ordered parents first."""
    block_counts = Counter(block.path for block in page.blocks)
    for path in reversed(page.paths[1:]):
        block_counts[path.parent] += block_counts[path]

    def is_cell(path: Path) -> bool:
        return path.anonymous or path.tag == "td"

    # Treat cells as paragraphs unless they are used for page layout, i.e. one of them exceeds its CELL_BLOCKS limit.
    layout_paths = {
        path.parent
        for path in page.paths
        if is_cell(path) and block_counts[path] > CELL_BLOCKS[path.tag]
    }
    layout_paths |= {path for path in page.paths if path.tag in ROOT_TAGS}

    def get_decay(path: Path) -> float:
        if (
            (path.parent not in layout_paths)
            if is_cell(path)
            else (path.tag in PROSE_TAGS)
        ):
            return 1.0
        in_article = path.parent.in_article or (
            path.parent.in_main and path.tag in ("header", "section")
        )
        in_article |= path.parent in named_article_paths
        return (
            settings.article_decay
            if in_article and path.tag != "article"
            else settings.decay
        )

    return {
        path: get_decay(path) * settings.doubt_weights[path.doubt]
        for path in page.paths[1:]
    }


def _smooth_path_scores(
    scores: dict[Path, float], decays: dict[Path, float]
) -> dict[Path, float]:
    """For each path, sum all scores weighted by the decays along the connecting edges, in a bottom-up and a top-down pass."""
    smoothed = defaultdict(float, scores)
    for path, decay in reversed(decays.items()):
        smoothed[path.parent] += decay * smoothed[path]
    for path, decay in decays.items():
        smoothed[path] += decay * (smoothed[path.parent] - decay * smoothed[path])
    return smoothed
