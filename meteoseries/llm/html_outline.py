"""Parse HTML into text blocks within nested containers, tolerating malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html import unescape

# HTML tags grouped by layout role.
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav "
    "ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IMPLIED_TAGS = frozenset("body head html".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright discussion footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo recommended related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that identify an article on pages that don't use the `article` element.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Prefixes of classes that describe a page's topic or state rather than an element's role.
_MODIFIER_CLASS_PREFIXES = (
    "category-",
    "has-",
    "is-",
    "no-",
    "tag-",
    "with-",
    "without-",
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a container's score propagated to its parent, and score multipliers for articles and headlines.
_DECAY = 0.6
_ARTICLE_BONUS = 2.0
_HEADLINE_BONUS = 1.8
# Menu detection thresholds: minimum link count and ratio of link text to non-link text.
_MENU_LINKS, _MENU_TEXT_RATIO = 3, 4


class _Box:
    """A tree node for a block element or an inline boilerplate element.

    `has_headline`, `has_main` and the prose and link counts cover the whole subtree. `shows_headline`,
    `paragraphs` and `score` exclude boilerplate (flagged by `furniture`), such as a site name in the header.
    """

    def __init__(
        self,
        parent: "_Box | None",
        tag: str,
        segment: str = "",
        is_boilerplate: bool = False,
    ):
        self.parent = parent
        self.tag = tag
        self.step = segment
        self.furniture = is_boilerplate
        self.in_article = tag in ("article", "main") or bool(
            parent and parent.in_article
        )
        self.path_id = parent.path_id if parent else 0
        if segment:
            digest = blake2b(
                f"{self.path_id}/{segment}".encode(), digest_size=8
            ).digest()
            self.path_id = int.from_bytes(digest, signed=True)
        self.classes, self.named_article = "", False
        self.has_main = tag == "main" and not is_boilerplate
        self.has_headline = self.shows_headline = tag in ("h1", "main")
        self.own_prose = self.prose = self.links = self.link_text = self.paragraphs = 0
        self.score = 0.0

    def is_menu(self) -> bool:
        mostly_links = (
            self.links >= self.prose or self.link_text >= _MENU_TEXT_RATIO * self.prose
        )
        return (
            bool(self.step)
            and not self.has_headline
            and self.links >= _MENU_LINKS
            and mostly_links
        )

    def holds_article_parts(self) -> bool:
        return self.in_article or self.named_article

    def path(self) -> str:
        segments, box = [], self
        while box:
            segments.append(box.step)
            box = box.parent
        return "/".join(filter(None, reversed(segments)))


class HtmlOutline:
    """The containers and text blocks of one page.

    A container's path lists the tags and classes from the body down to that container. Digits, positions
    and topic classes are omitted so that pages built from the same template have the same paths.
    """

    def __init__(self, html: str):
        parser = _OutlineParser()
        parser.read(html)
        self._boxes = parser.boxes
        self._blocks = parser.blocks
        self._mark_furniture()
        self._score()

    def best_path(self) -> tuple[int, str] | None:
        """Return the highest-scoring `(path_id, path)`, or None if there is no prose. Ties go to the first path."""
        scores, box_by_path = Counter(), {}
        for box in self._boxes:
            if box.step and box.score:
                bonus = _HEADLINE_BONUS if box.shows_headline and box.parent else 1
                scores[box.path_id] += (
                    box.score * bonus * (_ARTICLE_BONUS if box.tag == "article" else 1)
                )
                box_by_path[box.path_id] = box
        best_id = max(scores, key=scores.get, default=None)
        return None if best_id is None else (best_id, box_by_path[best_id].path())

    def paths(self) -> dict[int, bool]:
        """Map each path id that `main_text` can select to whether the path contains prose."""
        prose_ids = {box.path_id for box in self._boxes if box.step and box.score}
        return {
            box.path_id: box.path_id in prose_ids
            for box in self._boxes
            if box.step and not box.furniture
        }

    def main_text(self, preferred_ids: Sequence[int] = ()) -> tuple[str, str | None]:
        """Return `(text, path)` for the first match in `preferred_ids`, falling back to the highest-scoring path.

        Preferred paths with prose take priority over those without.
        """
        box_by_path = {
            box.path_id: box for box in self._boxes if box.step and not box.furniture
        }
        prose_ids = {box.path_id for box in self._boxes if box.step and box.score}
        selected_id = next(
            (
                path_id
                for ids in (prose_ids, box_by_path)
                for path_id in preferred_ids
                if path_id in ids
            ),
            None,
        )
        if selected_id is None:
            selected_id, _ = self.best_path() or (None, None)
        content_boxes = self._article_parts(selected_id)
        for box in self._boxes:
            if not box.furniture and box.parent in content_boxes:
                content_boxes.add(box)
        text = "\n".join(text for box, text in self._blocks if box in content_boxes)
        return text, box_by_path[selected_id].path() if content_boxes else None

    def _article_parts(self, path_id: int | None) -> set[_Box]:
        """Return the containers at a path that belong to the article, which is usually all of them.

        Bare `div`s, table cells and grid columns such as `col-8` and `col-4` share a path regardless of content.
        If one has the headline and most of the prose, others are included only if their classes match exactly.
        """
        containers = [
            box
            for box in self._boxes
            if box.step and box.path_id == path_id and not box.furniture
        ]
        total_score = sum(box.score for box in containers)
        for candidate in containers:
            is_layout = (
                candidate.tag in ("div", "td")
                and not candidate.parent.holds_article_parts()
            )
            if (
                is_layout
                and candidate.shows_headline
                and candidate.paragraphs > 1
                and 2 * candidate.score > total_score
            ):
                return (
                    {candidate}
                    if candidate.step == candidate.tag
                    else {box for box in containers if box.classes == candidate.classes}
                )
        return set(containers)

    def _mark_furniture(self) -> None:
        """Flag link lists as boilerplate, exempt article wrappers, and propagate the flag to descendants."""
        for box in reversed(self._boxes):
            box.prose += box.own_prose
            if parent := box.parent:
                parent.prose += box.prose
                parent.links += box.links
                parent.link_text += box.link_text
                parent.has_headline |= box.has_headline
                parent.has_main |= box.has_main
        for box in self._boxes[1:]:
            has_most_content = (
                box.has_headline
                and box.tag != "header"
                and 2 * box.prose > self._boxes[0].prose
            )
            wraps_page = has_most_content or box.has_main
            box.furniture = (
                box.parent.furniture
                or box.is_menu()
                or (box.furniture and not wraps_page)
            )

    def _score(self) -> None:
        for box in reversed(self._boxes):
            if not box.furniture:
                box.score += box.own_prose
                box.paragraphs += box.own_prose > 0
                if parent := box.parent:
                    parent.score += box.score * (_DECAY if box.step else 1)
                    parent.paragraphs += box.paragraphs
                    parent.shows_headline |= box.shows_headline


class _OutlineParser:
    """Parse a page's tags into boxes and text blocks, automatically closing unclosed elements."""

    def __init__(self):
        self.boxes = [_Box(None, "body", "body")]
        self.blocks: list[tuple[_Box, str]] = []
        self._stack = [("body", self.boxes[0])]
        self._open = Counter()
        self._pieces: list[str] = []
        self._in_link = False

    def read(self, html: str) -> None:
        for text, is_end_tag, tag, attributes in _tokenize_html(html):
            if text:
                self._add_text(text)
            if tag in _BLOCK_TAGS:
                self._end_block()
            if tag == "br":
                self._pieces.append(" ")
            elif is_end_tag:
                self._close(tag)
            elif tag and tag not in _IMPLIED_TAGS:
                self._start(tag, attributes)
        self._end_block()

    @property
    def _box(self) -> _Box:
        return self._stack[-1][1]

    def _add_text(self, raw_text: str) -> None:
        text, box = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text)), self._box
        if box.parent is None or box.tag in _BLOCK_TAGS:
            self._pieces.append(text)
            if self._in_link:
                box.link_text += len(text.strip())
            else:
                box.own_prose += len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            box = self._box
            self.blocks.append(
                (box if box.tag in _BLOCK_TAGS else box.parent or box, text)
            )
        self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _BLOCK_TAGS and self._box.tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._close(self._box.tag)
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parsed_attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        box = self._box
        if tag == "a":
            self._in_link = "href" in parsed_attrs
            box.links += self._in_link
        keywords = _extract_name_keywords(parsed_attrs)
        has_article_keyword = not keywords.isdisjoint(_ARTICLE_KEYWORDS)
        is_boilerplate = _is_hidden(parsed_attrs) or _is_boilerplate(
            tag, keywords, has_article_keyword or box.holds_article_parts()
        )
        if tag in _BLOCK_TAGS or (is_boilerplate and not box.furniture):
            box = _Box(
                box,
                tag,
                _path_segment(tag, parsed_attrs) if tag in _CONTAINER_TAGS else "",
                is_boilerplate,
            )
            box.classes, box.named_article = (
                _semantic_classes(parsed_attrs),
                has_article_keyword,
            )
            self.boxes.append(box)
        self._stack.append((tag, box))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack[-1][0]
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._stack.pop()
            self._open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(preceding_text, is_end_tag, tag, attributes)` for each tag. Comments have an empty tag name."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        end_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _NON_RENDERED_TAGS:
            if not end_slash and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                    html, pos
                )
                pos = end_match.start() if end_match else len(html)
            tag = ""
        yield text, bool(end_slash), tag, attributes
    yield html[pos:], False, "", ""


def _semantic_classes(attributes: dict[str, str]) -> str:
    """Return the classes without modifiers like `has-sidebar` or `tag-cookies`, which would look like boilerplate."""
    return " ".join(
        name
        for name in attributes.get("class", "").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    )


def _path_segment(tag: str, attributes: dict[str, str]) -> str:
    """Build a path segment from the tag and its classes (or its id as a fallback), stripping their digits."""
    names = _semantic_classes(attributes) or attributes.get("id") or ""
    return ".".join([tag, *sorted(set(re.sub(r"[0-9]+", "", names.lower()).split()))])


def _extract_name_keywords(attributes: dict[str, str]) -> set[str]:
    if not attributes:
        return set()
    names = " ".join(
        [
            _semantic_classes(attributes),
            attributes.get("id", ""),
            attributes.get("role", ""),
        ]
    )
    return set(map(str.lower, _NAME_PART_PATTERN.findall(names)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, keywords: set[str], in_article: bool) -> bool:
    """Check for boilerplate tags and keywords. An article's header is exempt because it contains the headline."""
    indicators = ({tag} & _BOILERPLATE_TAGS) | (keywords & _BOILERPLATE_KEYWORDS)
    return bool(indicators - {"header"} if in_article else indicators)
