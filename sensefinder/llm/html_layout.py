"""Parse a web page into text blocks, scored containers and boilerplate candidates for ``html_extraction``.

Only structure marks an element as definite boilerplate: its tag, its role, high link density, or being an article
nested after another article's prose. Keywords in a class or id are only a hint, which lowers scores.
"""

from __future__ import annotations

import operator
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

# HTML tags grouped by their function in a page.
_CONTAINER_TAGS = set(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set("address blockquote caption dd details dl dt fieldset figcaption".split())
)
_BLOCK_TAGS |= set(
    "figure hgroup legend li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_NON_CONTENT_TAGS |= set("button select textarea".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"td", "th", "tr"}

_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation toolbar".split()
)

# Class and id keywords: those that suggest boilerplate, generic suffixes such as "box", and prefixes that only
# describe the layout.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
_BOX_WORDS = (
    "area bar block body box button container content item link list panel post section slot thread unit wrap wrapper"
).split()
_LAYOUT_WORDS = ("category", "has", "no", "tag", "with", "without")
_BOX_SUFFIX_PATTERN = re.compile(f"(?: ?(?:{'|'.join(_BOX_WORDS)})s?)$")
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:readers?\W+|user\W+)?(?:comments?|replies)[\d\W]*", re.IGNORECASE
)

# Name scores: a weak match only contains a keyword ("related-work"), while a strong match names the element as
# boilerplate ("related-posts", "top-ad").
_MENTIONED, _CALLED = 1, 2

# Matches a comment, tag or declaration. Each may also end at end of input, which prevents backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects integers with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]*[a-z]|[A-Z]+(?![a-z])")
_ARTICLE_PART_PATTERN = re.compile("article|entry|post|story", re.IGNORECASE)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A path keeps only the innermost few elements, so outer wrappers do not affect it.
_MAX_PATH_STEPS = 4

# Maximum number of blocks between a page's title and the container it belongs to.
_MAX_TITLE_DISTANCE = 2

# An element is a link list if more than this fraction of its text is inside links.
_LINK_DENSITY_THRESHOLD = 0.7

# Container score multipliers.
_TITLED = 3.0
_DECLARED_MAIN = 3.0
_SUSPECT = 0.5
_IN_FURNITURE = 0.02

# Minimum character count for prose: longer than a byline or the label of an ad or button.
MIN_PROSE_LENGTH = 100


@dataclass(eq=False)
class _Element:
    """An HTML element and the state it inherits from its ancestors.

    ``fence`` is the depth of the innermost enclosing structural boilerplate, or 0 if there is none. ``doubt`` is
    the equivalent for boilerplate identified only by name. Each step of ``path`` is a tag and its classes.
    ``box`` is the nearest ancestor, or the element itself, that is a container or has a class.
    """

    tag: str
    depth: int = 0
    path: tuple[tuple[str, ...], ...] = ()
    container: _Element | None = None
    box: _Element | None = None
    article: _Element | None = None
    fence: int = 0
    heading_fence: int = 0
    suspicion: int = 0
    doubt: int = 0
    heading_doubt: int = 0
    own_header: bool = False
    unseen: bool = False
    named: bool = False
    first: int = 0
    stop: int = 0
    prose: float = 0
    article_prose: int = 0
    chars: int = 0
    link_chars: int = 0
    parts: Counter = field(default_factory=Counter)


class _LayoutParser:
    """Single-pass parser that collects blocks and containers, tolerating unclosed and unmatched tags as browsers do."""

    def __init__(self) -> None:
        body = _Element("body", path=(("body",),))
        body.box = body
        self.stack = [body]
        self.open_blocks = [body]
        self.containers = [body]
        self.open_tags = Counter()
        self.blocks = []
        self.titles = []
        self.suspects = []
        self.totals = [(0, 0, 0)]
        self.pending = []
        self.pending_link_chars = 0
        self.only_labels = True

    def read(self, html: str) -> None:
        """Parse a complete HTML page."""
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, (closing, name, attributes) = markup.end(), markup.groups("")
            tag = name.lower()
            if tag and not closing:
                self._start_tag(tag, attributes)
            if closing or attributes.endswith("/") and tag in _NON_CONTENT_TAGS:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._close_through(self.stack[0])

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self.open_blocks[-1].tag in {
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        }:
            self._close_through(self.open_blocks[-1])
        element = self._open(
            tag,
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
            },
        )
        self.stack.append(element)
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(element)
        if tag in _CONTAINER_TAGS:
            self.containers.append(element)
        if tag in _BLOCK_TAGS and element.suspicion:
            self.suspects.append(element)

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        for element in reversed(self.stack if self.open_tags[tag] else []):
            if element.tag == tag:
                return self._close_through(element)
            if (
                element.tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _NON_CONTENT_TAGS
            ):
                return None

    def _add_text(self, escaped_text: str) -> None:
        if escaped_text and not self.stack[-1].unseen:
            self.pending.append(
                unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", escaped_text))
            )
            self.pending_link_chars += (
                len(self.pending[-1].strip()) if self.open_tags["a"] else 0
            )
            is_label = (
                self.stack[-1].tag not in _BLOCK_TAGS
                and self.stack[-1].suspicion == _CALLED
            )
            self.only_labels &= is_label or self.pending[-1].isspace()

    def _open(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent_block = self.open_blocks[-1]
        parent = self.stack[-1]
        name_score = 0
        keywords = set()
        hidden = parent.unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attrs)
        roles = _BOILERPLATE_ROLES.intersection(attrs.get("role", "").lower().split())
        if tag not in _HEADING_TAGS and not (
            self.open_tags["pre"] or self.open_tags["code"]
        ):
            name_score, keywords = _score_boilerplate_names(attrs)
        if tag not in _BLOCK_TAGS:
            inherited_score = 0 if parent is parent_block else parent.suspicion
            return _Element(
                tag,
                unseen=hidden or bool(roles),
                suspicion=max(name_score, inherited_score),
            )

        depth = parent_block.depth + 1
        classes = attrs.get("class", "").split() or attrs.get("id", "").split()
        is_comment = (
            tag == "article"
            and parent_block.article
            and parent_block.article.article_prose >= MIN_PROSE_LENGTH
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or roles or is_comment
        has_boilerplate_name = name_score == _CALLED
        is_header = keywords | roles | ({tag} & _BOILERPLATE_TAGS) == {"header"}
        is_article_header = is_header and bool(
            parent_block.article or _ARTICLE_PART_PATTERN.search(" ".join(classes))
        )
        element = _Element(
            tag,
            depth,
            path=(*parent_block.path, (tag, *classes))[-_MAX_PATH_STEPS:],
            container=(
                parent_block
                if parent_block.tag in _CONTAINER_TAGS
                else parent_block.container
            ),
            fence=depth if is_boilerplate else parent_block.fence,
            heading_fence=(
                depth
                if is_boilerplate and not is_article_header
                else parent_block.heading_fence
            ),
            suspicion=name_score,
            doubt=depth if has_boilerplate_name else parent_block.doubt,
            heading_doubt=(
                depth
                if has_boilerplate_name and not is_article_header
                else parent_block.heading_doubt
            ),
            own_header=is_article_header,
            unseen=hidden,
            named=bool(classes),
            first=len(self.blocks),
        )
        element.box = element if classes or tag in _CONTAINER_TAGS else parent_block.box
        excluded_from_article = (
            is_boilerplate or has_boilerplate_name
        ) and not is_header
        element.article = (
            element
            if tag == "article"
            else None if excluded_from_article else parent_block.article
        )
        return element

    def _close_through(self, target: _Element) -> None:
        element = None
        while element is not target:
            if self.stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            element = self.stack.pop()
            self.open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self.open_blocks.pop().stop = len(self.blocks)

    def _end_block(self) -> None:
        if not self.pending or self.stack[-1].unseen:
            return
        text = " ".join("".join(self.pending).split())
        link_chars = self.pending_link_chars
        is_label = self.only_labels and len(text) < MIN_PROSE_LENGTH
        self.pending, self.pending_link_chars, self.only_labels = [], 0, True
        element = self.open_blocks[-1]
        if not text or is_label and element.tag in _CONTAINER_TAGS:
            return
        container = element if element.tag in _CONTAINER_TAGS else element.container
        if element.tag != "h1" and element.box.tag not in ("p", *_HEADING_TAGS):
            element.box.chars += len(text)
            element.box.link_chars += link_chars
        if element.fence <= container.depth:
            prose_score = max(len(text) - 2 * link_chars, 0)
            container.prose += (
                prose_score
                if element.doubt <= container.depth
                else prose_score * _IN_FURNITURE
            )
        if (
            element.article
            and element.tag not in _HEADING_TAGS
            and element.fence <= element.article.depth
        ):
            element.article.article_prose += len(text)
        if element.tag == "h1":
            self.titles.append(len(self.blocks))
        elif (
            element.tag in _HEADING_TAGS
            and container.first == len(self.blocks)
            and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            self._call_furniture(container)
        self.blocks.append((text, element))
        char_counts = (
            len(text),
            link_chars,
            len(text) * (element.tag not in _CONTAINER_TAGS),
        )
        self.totals.append(tuple(map(operator.add, self.totals[-1], char_counts)))

    def _call_furniture(self, container: _Element) -> None:
        if not container.suspicion:
            self.suspects.append(container)
        container.suspicion, container.doubt = _CALLED, container.depth


def _is_hidden(attrs: dict[str, str]) -> bool:
    return (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )


def _score_boilerplate_names(attrs: dict[str, str]) -> tuple[int, set[str]]:
    """Return the boilerplate score of an element's class and id names, and the keywords that matched.

    A keyword is a strong match if it is the last word of a name, ignoring a generic suffix.
    """
    score, keywords = 0, set()
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        normalized = " ".join(
            takewhile(
                lambda word: word not in _LAYOUT_WORDS,
                map(str.lower, _NAME_WORD_PATTERN.findall(name)),
            )
        )
        words = _BOX_SUFFIX_PATTERN.sub("", normalized).split()
        if matches := _BOILERPLATE_WORDS.intersection(words):
            score = max(score, _CALLED if words[-1] in matches else _MENTIONED)
            keywords = keywords | matches
    return score, keywords


def _path_variants(path: tuple[tuple[str, ...], ...]) -> list[str]:
    """Return the path with serial numbers masked, with only each step's first class, and unchanged.

    The per-host vote determines which variant fits.
    """
    exact_path = ">".join(map(".".join, path))
    return [
        _SERIAL_NUMBER_PATTERN.sub("#", exact_path),
        ">".join(".".join(step[:2]) for step in path),
        exact_path,
    ]


def _enclosing_text_container(container: _Element) -> _Element:
    """Return the container of the full text that this container's paragraphs belong to."""
    if container.article:
        return container.article
    for _ in range(_MAX_PATH_STEPS):
        parent = container.container
        if (
            parent is None
            or parent.container is None
            or container.depth in (container.fence, container.doubt)
        ):
            break
        has_similar_siblings = parent.parts[container.path] > 1 and (
            container.named or container.tag == "section"
        )
        if not has_similar_siblings and 4 * parent.prose <= container.prose:
            break
        container = parent
    return container


def parse_page_layout(html: str) -> tuple[list[dict], list[dict], list[dict]]:
    """Return a page's text blocks in order, its candidate article containers, and its boilerplate candidates.

    A block has ``text``, ``fence`` (depth of the innermost enclosing structural boilerplate or link list) and
    ``doubt`` (depth of the innermost enclosing element named as boilerplate). ``slot`` is the path of the container,
    at ``slot_depth``, that the site's template would have generated for it. Headings fill no slot and have depth -1.

    A container has ``paths``, ``score``, ``depth``, ``fenced`` (whether it is inside boilerplate), the block range
    ``first, stop``, and ``title`` (the index of its title block, if that comes just before the range).

    A boilerplate candidate has ``path``, ``depth``, a block range, ``suspicion`` (its name score), ``own_header``
    (whether it is the article's header), and character counts: total, in links, and in paragraph-like elements.
    """
    parser = _LayoutParser()
    parser.read(html)
    blocks = [_describe_block(text, element) for text, element in parser.blocks]
    prose_scores = _prose_by_enclosing_container(parser.containers)

    # Keep one unscored container per path as a candidate, in case the host votes for that path.
    by_size = sorted(
        parser.containers, key=lambda container: container.stop - container.first
    )
    unscored = {
        container.path: container
        for container in by_size
        if container not in prose_scores and not container.fence
    }
    container_candidates = (
        _describe_container(
            element, prose_scores.get(element, 0), parser.titles, blocks
        )
        for element in [*prose_scores, *unscored.values()]
    )
    boilerplate_candidates = [
        _describe_boilerplate_candidate(element, parser.totals)
        for element in parser.suspects
        if element.first < element.stop
    ]
    return (
        blocks,
        [container for container in container_candidates if container],
        boilerplate_candidates,
    )


def _describe_block(text: str, element: _Element) -> dict:
    box = element.box
    is_heading = element.tag in _HEADING_TAGS
    link_list_depth = (
        box.depth
        if box.link_chars > _LINK_DENSITY_THRESHOLD * box.chars and element.tag != "h1"
        else 0
    )
    slot = element if element.tag in _CONTAINER_TAGS else element.container
    return {
        "text": text,
        "fence": max(
            element.heading_fence if is_heading else element.fence, link_list_depth
        ),
        "doubt": element.heading_doubt if is_heading else element.doubt,
        "slot": _inner_path(slot),
        "slot_depth": -1 if is_heading else slot.depth,
    }


def _describe_boilerplate_candidate(
    element: _Element, prefix_sums: list[tuple[int, int, int]]
) -> dict:
    char_counts = zip(
        ("chars", "link_chars", "paragraph_chars"),
        map(operator.sub, prefix_sums[element.stop], prefix_sums[element.first]),
    )
    element_fields = {
        name: getattr(element, name)
        for name in ("depth", "first", "stop", "suspicion", "own_header")
    }
    return {
        "path": _SERIAL_NUMBER_PATTERN.sub("#", _inner_path(element)),
        **element_fields,
        **dict(char_counts),
    }


def _inner_path(element: _Element) -> str:
    return ">".join(
        [*(step[0] for step in element.path[:-1]), ".".join(element.path[-1])]
    )


def _prose_by_enclosing_container(containers: list[_Element]) -> dict[_Element, float]:
    """Map each enclosing container to the maximum prose score of its parts.

    Taking the maximum rather than the sum keeps many short comments from outscoring an article.
    """
    prose_containers = sorted(
        (container for container in containers if container.prose),
        key=lambda container: container.prose,
    )
    for container in prose_containers:
        if container.container:
            container.container.parts[container.path] += 1
    return {
        _enclosing_text_container(container): container.prose
        for container in prose_containers
    }


def _describe_container(
    container: _Element,
    prose_score: float,
    title_indices: list[int],
    blocks: list[dict],
) -> dict | None:
    """Return a container's scored record, or None for boilerplate. Forms are kept, as they may wrap a whole page."""
    if 0 < container.fence == container.depth and container.tag != "form":
        return None
    titles_start = bisect_left(title_indices, container.first)
    titles_stop = bisect_left(title_indices, container.stop)
    has_title = titles_start < titles_stop
    title_index = (
        title_indices[titles_start - 1]
        if titles_start and container.first < container.stop and not has_title
        else None
    )
    if title_index is not None:
        title_in_boilerplate = (
            blocks[title_index]["fence"] > container.fence
            or blocks[title_index]["doubt"] > container.doubt
        )
        title_index = (
            None
            if title_in_boilerplate
            or container.first - title_index > _MAX_TITLE_DISTANCE + 1
            else title_index
        )
    score = prose_score * (_TITLED if has_title or title_index is not None else 1.0)
    score *= _DECLARED_MAIN if container.tag in ("article", "main") else 1
    in_boilerplate = container.fence > 0 and not has_title
    if (
        in_boilerplate
        or container.doubt
        and not (has_title and container.stop - container.first > 1)
    ):
        score *= _IN_FURNITURE
    elif container.suspicion:
        score *= _SUSPECT
    position = {
        "depth": container.depth,
        "first": container.first,
        "stop": container.stop,
        "title": title_index,
    }
    return {
        "paths": _path_variants(container.path),
        "score": score,
        "fenced": in_boilerplate,
        **position,
    }
