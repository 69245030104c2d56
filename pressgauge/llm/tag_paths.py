"""Parse a web page into a sequence of text blocks, each with its root-to-leaf tag path."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pressgauge.llm.element_names import (
    ARTICLE_NAMES,
    NAMING_ATTRIBUTES,
    BoilerplateLevel,
    classify_boilerplate,
    tokenize_names,
)

# Matches a comment, a declaration, a whole raw-text or non-prose element, or a tag with its name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(?P<raw>script|style|textarea|title|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Digits after a word are a sibling index, as in "part-2". Other digits identify a role, as in "col-8" or "c417".
NUMERIC_SUFFIX = re.compile(r"(?<=[A-Za-z]{4})[-_]?[0-9]++")

# Keep at most eight digits: that already exceeds the Unicode range, and Python rejects thousands of digits.
NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML elements by category.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body center details dialog div fieldset footer form header html main menu nav section "
    "summary".split()
)
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
ROOT_TAGS = {"", "html", "body"}

# Without a class or an id these tags have no identifiable role, so their paths are keyed by position.
GENERIC_TAGS = {"div", "td"}

# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS | {"p"}, HEADING_TAGS
)

# The heading of a comment section in English, French, German or Spanish, with or without a count.
COMMENTS_HEADING = re.compile(
    r"(?i)[\W\d]*+(?:reader )?(?:comments?|commentaires?|kommentare?|comentarios?)[\W\d]*+"
)


@dataclass(eq=False)
class Path:
    """A node in the tag path tree, shared by all elements reached through the same tags and classes.

    ``in_main`` is set inside the page's marked main content, and ``in_article`` inside an article there. An
    ``anonymous`` path represents a single generic element. ``furniture`` flags definite boilerplate: a boilerplate tag
    or a hidden element. ``doubt`` is the level of suspected boilerplate, based on the element's names or on its being
    a form or an article nested in another article's text; it is reset if the element turns out to wrap the article.
    ``words`` holds the tag and the tokens of its names.
    """

    parent: "Path | None"
    tag: str
    anonymous: bool = False
    in_main: bool = False
    in_article: bool = False
    furniture: bool = False
    doubt: BoilerplateLevel = BoilerplateLevel.NONE
    words: frozenset[str] = frozenset()
    wraps_article: bool = False
    children: dict = field(default_factory=dict)

    def clear_wrappers(self) -> None:
        """Mark this path and its ancestors as article wrappers and reset their boilerplate level."""
        path = self
        while path is not None and not path.wraps_article:
            path.wraps_article, path.doubt, path = (
                True,
                BoilerplateLevel.NONE,
                path.parent,
            )


class Block(NamedTuple):
    """Text between two block boundaries. ``holder`` is the numeric id of its container element."""

    path: Path
    holder: int
    text: str
    link_length: int


class _Element(NamedTuple):
    tag: str
    path: Path
    holder: int
    container: int
    in_link: bool
    silent: bool
    first_block: int = 0
    doubted: bool = False


class Page:
    """A parsed page: ``blocks`` in document order and ``paths`` with parents before children. Accepts any string."""

    def __init__(self, source: str):
        self.paths = [Path(None, "")]
        self.blocks: list[Block] = []
        self._open = [_Element("", self.paths[0], -1, -1, False, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_length = 0
        self._all_doubted = True
        self._article_has_begun = False
        position = 0
        for markup in MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"], position)
        self._add_text(source[position:])
        self._end_block()

    def within(self, predicate: Callable[[Path], bool]) -> set[Path]:
        """Return the paths that satisfy ``predicate`` and all their descendants."""
        matched = set()
        for path in self.paths:
            if path.parent in matched or predicate(path):
                matched.add(path)
        return matched

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].silent:
            if "&" in text:
                text = html.unescape(NUMERIC_REFERENCE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._all_doubted &= self._open[-1].doubted or text.isspace()
            if self._open[-1].in_link:
                self._link_length += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1]
                # To keep sentences intact, inline boilerplate names apply only if the block has no other text.
                path = (
                    self._doubted_step(element.path)
                    if self._all_doubted
                    else element.path
                )
                self.blocks.append(
                    Block(path, element.holder, text, min(self._link_length, len(text)))
                )
                if element.path.tag in HEADING_TAGS - {
                    "h1"
                } and COMMENTS_HEADING.fullmatch(text):
                    self._skip_section()
            self._pieces, self._link_length, self._all_doubted = [], 0, True

    def _skip_section(self) -> None:
        """If the latest block is the first in a container, drop it and skip the rest of that container."""
        just_opened = list(
            takewhile(
                lambda element: element.first_block == len(self.blocks) - 1,
                reversed(self._open[1:]),
            )
        )
        depth = next(
            (
                depth
                for depth, element in enumerate(just_opened, 1)
                if element.tag in ("div", "section")
            ),
            0,
        )
        if depth:
            self._open[-depth:] = [
                element._replace(silent=True) for element in self._open[-depth:]
            ]
            self.blocks.pop()

    def _start(self, tag: str, source: str, number: int) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and source.endswith("/")
        ):
            return
        while tag in BLOCK_TAGS and (
            (open_tag := self._open[-1].path.tag) == "p"
            or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close(open_tag)

        attributes = {
            name.lower(): "".join(values) for name, *values in ATTRIBUTE.findall(source)
        }
        is_boilerplate = tag in BOILERPLATE_TAGS or _is_hidden(attributes)
        parent = self._open[-1]
        if tag in BLOCK_TAGS:
            path = self._step(parent.path, tag, attributes, is_boilerplate, number)
            container = (
                parent.container if tag in PROSE_TAGS and tag != "li" else number
            )
            element = _Element(
                tag,
                path,
                parent.container,
                container,
                parent.in_link,
                parent.silent,
                len(self.blocks),
            )
            self._open.append(element)
        else:
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            likely_boilerplate = parent.doubted or (
                not in_code
                and classify_boilerplate(tag, attributes) == BoilerplateLevel.STRONG
            )
            in_link = parent.in_link or "href" in attributes
            skip_text = parent.silent or is_boilerplate
            self._open.append(
                parent._replace(
                    tag=tag,
                    in_link=in_link,
                    silent=skip_text,
                    doubted=likely_boilerplate,
                )
            )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. An inline end tag cannot close a block."""
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and (
            tag in BLOCK_TAGS
            or tag in BOILERPLATE_TAGS
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _step(
        self,
        parent: Path,
        tag: str,
        attributes: dict[str, str],
        is_boilerplate: bool,
        number: int,
    ) -> Path:
        """Get or create the child path for an element. Siblings that differ only by a numeric suffix share a path."""
        names = " ".join(
            attributes[name] for name in NAMING_ATTRIBUTES if name in attributes
        )
        name_tokens = tokenize_names(names) if names else frozenset()
        anonymous = tag in GENERIC_TAGS and not name_tokens
        key = (
            number
            if anonymous
            else (tag, frozenset(NUMERIC_SUFFIX.sub("", names).split()), is_boilerplate)
        )
        if key not in parent.children:
            words = name_tokens | {tag}
            is_site_header = (
                "header" in words
                and not parent.in_main
                and not name_tokens & ARTICLE_NAMES
            )
            is_nested_article = (
                tag == "article"
                and self._open_tags["article"] > 0
                and self._article_has_begun
            )
            boilerplate_level = (
                BoilerplateLevel.STRONG
                if is_site_header or is_nested_article or tag == "form"
                else classify_boilerplate(tag, attributes)
            )
            if tag in ("html", "body", "main") or (
                tag in HEADING_TAGS and not is_site_header
            ):
                boilerplate_level = BoilerplateLevel.NONE
            in_article = (
                parent.in_article
                or tag == "article"
                or ("article" in name_tokens and tag not in ("html", "body"))
            )
            in_main = parent.in_main or in_article or tag == "main"
            parent.children[key] = Path(
                parent,
                tag,
                anonymous,
                in_main,
                in_article,
                is_boilerplate,
                boilerplate_level,
                words,
            )
            self.paths.append(parent.children[key])
            if tag == "main" or (tag == "h1" and in_main):
                parent.clear_wrappers()
            self._article_has_begun |= (
                tag == "p"
                and self._open_tags["article"] > 0
                and "header" not in parent.words
            )
        return parent.children[key]

    def _doubted_step(self, parent: Path) -> Path:
        if "span" not in parent.children:
            parent.children["span"] = Path(
                parent,
                "span",
                False,
                parent.in_main,
                parent.in_article,
                doubt=BoilerplateLevel.STRONG,
            )
            self.paths.append(parent.children["span"])
        return parent.children["span"]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(HIDDEN_STYLE.search(attributes["style"].lower()))
    )
