"""Extract the main text of web pages by scoring their DOM trees.

1. Filter out boilerplate elements by tag, ARIA role, class name or id.
2. Score each passage by length and comma count, except link-only passages. Add the score to the
   passage's container, and to that container's ancestors with decreasing weights.
3. Discount each container's score by its link density, and double it if the tag, class name or id
   indicates content. Passages in the same container as a headline count twice.
4. Keep the highest-scoring container and any siblings that score well or look like prose,
   excluding the link lists inside them.

Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tallyrun.llm.page_tree import HEADINGS, Element, Page, parse_page
from tallyrun.llm.texts import map_texts

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad adbox ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookiebar cookies copyright disclaimer discussion "
    "foot footer gdpr login mainmenu mainnav masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar sidenav signup social sponsor sponsored submenu subnav subscribe toolbar topbar "
    "topmenu topnav widget".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_CONTENT_TAGS = frozenset(("article", "main"))
_PARAGRAPH_TAGS = HEADINGS | frozenset(
    "p pre li dt dd figcaption caption summary".split()
)
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset("blockquote dl figure ol table ul".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes describe an element's state or topic, e.g. "has-sidebar" or "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_COMMAS = ",，、،"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PASSAGE_CHARS = 25
_CHARS_PER_POINT, _MAX_LENGTH_POINTS = 100, 3
_CONTENT_FACTOR = 2
_SIBLING_SHARE, _SIBLING_POINTS = 0.25, 10
_PROSE_CHARS = 80
_PROSE_LINK_DENSITY = 0.25
_LIST_LINK_DENSITY = 0.5


def extract_pages(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with extracted ``text``, overwriting any existing ``text``.

    Rows are processed independently, and all other columns are unchanged.
    """
    return pages.withColumn("text", main_text("html")).drop("html")


def main_text(html: Column | str) -> Column:
    """Apply ``extract_text`` to a column. Nulls become empty strings."""
    return map_texts(
        html, lambda data: extract_text(data.decode(errors="replace")), "string"
    )


def extract_text(html: str) -> str:
    """Return the passages of a page's article in document order, separated by blank lines.

    Character references are decoded, and whitespace within a passage is collapsed. Ties go to the
    first container. Returns an empty string if the page contains only boilerplate and links.
    """
    page = parse_page(html)
    passages, stats = _collect_element_stats(page)
    best = max(page.elements, key=lambda element: _score_element(element, stats))
    if not _score_element(best, stats):
        return ""
    selected = _expand_to_siblings(_find_article_root(best, stats), page, stats)
    for element in page.elements:
        if element.parent in selected and not _is_link_list(element, stats[element]):
            selected.add(element)
    return "\n\n".join(text for block, text in passages if block in selected)


@dataclass
class _ElementStats:
    """Character counts and scores for an element. ``own_points`` excludes nested containers."""

    chars: int = 0
    link_chars: int = 0
    points: float = 0
    own_points: float = 0
    has_headline: bool = False

    @property
    def link_density(self) -> float:
        return min(1, self.link_chars / self.chars) if self.chars else 0


def _collect_element_stats(
    page: Page,
) -> tuple[list[tuple[Element, str]], dict[Element, _ElementStats]]:
    """Return the non-boilerplate passages and their statistics aggregated per element."""
    boilerplate = _find_boilerplate(page)
    links = _collect_subtrees(
        page, lambda element: element.tag == "a" and "href" in element.attributes
    )
    passages, stats = [], defaultdict(_ElementStats)
    for passage in page.passages:
        fragments = [
            fragment for fragment in passage.fragments if fragment[0] not in boilerplate
        ]
        if text := " ".join("".join(data for _, data in fragments).split()):
            passages.append((passage.block, text))
            link_text = " ".join(
                data for element, data in fragments if element in links
            )
            link_chars = len(" ".join(link_text.split()))
            stats[passage.block].chars += len(text)
            stats[passage.block].link_chars += link_chars
            points = _score_passage(text) if link_chars < len(text) else 0
            for container, weight in zip(
                _iter_containers(passage.block), _ANCESTOR_WEIGHTS
            ):
                stats[container].points += weight * points
            innermost_stats = stats[next(_iter_containers(passage.block))]
            innermost_stats.own_points += points
            innermost_stats.has_headline |= passage.block.tag == "h1"
    for element in reversed(page.elements[1:]):
        if element_stats := stats.get(element):
            stats[element.parent].chars += element_stats.chars
            stats[element.parent].link_chars += element_stats.link_chars
    return passages, stats


def _score_passage(text: str) -> float:
    length_points = min(len(text) / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
    points = 1 + length_points + sum(map(text.count, _COMMAS))
    return points * min(1, len(text) / _FULL_PASSAGE_CHARS)


def _iter_containers(block: Element | None) -> Iterator[Element]:
    """Yield ``block`` and its block ancestors, innermost first, skipping paragraph tags."""
    while block:
        if block.tag not in _PARAGRAPH_TAGS:
            yield block
        block = block.parent and block.parent.block


def _score_element(element: Element, stats: dict[Element, _ElementStats]) -> float:
    element_stats = stats.get(element)
    if not element_stats or not element_stats.points:
        return 0
    points = (
        element_stats.points + element_stats.has_headline * element_stats.own_points
    )
    is_content = (
        _is_article(element) or _get_class_and_id_words(element) & _CONTENT_NAMES
    )
    return (
        points
        * (1 - element_stats.link_density)
        * (_CONTENT_FACTOR if is_content else 1)
    )


def _find_article_root(best: Element, stats: dict[Element, _ElementStats]) -> Element:
    """Return the article containing ``best``, or else its outermost wrapper with no other text."""
    if article := next(
        (
            container
            for container in _iter_containers(best)
            if container.tag == "article"
        ),
        None,
    ):
        return article
    chars = stats[best].chars
    while best.parent and not _is_article(best) and stats[best.parent].chars == chars:
        best = best.parent
    return best


def _expand_to_siblings(
    root: Element, page: Page, stats: dict[Element, _ElementStats]
) -> set[Element]:
    """Return ``root``, the siblings that continue it, and any headings directly before them."""
    selected, is_selected = set(), False
    for element in reversed(page.elements):
        if element.parent is root.parent and stats[element].chars:
            if element.tag not in HEADINGS or element is root:
                is_selected = element is root or _is_continuation(element, root, stats)
            if is_selected:
                selected.add(element)
    return selected


def _is_continuation(
    sibling: Element, root: Element, stats: dict[Element, _ElementStats]
) -> bool:
    """Return whether ``sibling`` is prose, has the same tag and class as ``root``, or scores well.

    An explicitly marked article is considered complete, so only matching siblings can extend it.
    """
    sibling_stats = stats[sibling]
    root_class = root.attributes.get("class")
    matches_root = (sibling.tag, sibling.attributes.get("class")) == (
        root.tag,
        root_class,
    )
    if (
        _is_article(root)
        and not matches_root
        or sibling_stats.link_density > _PROSE_LINK_DENSITY
    ):
        return False
    if sibling.tag in _PROSE_TAGS:
        return sibling_stats.chars >= _PROSE_CHARS
    if matches_root and (root_class or root.tag == "section"):
        return True
    root_score = _score_element(root, stats)
    threshold = max(_SIBLING_SHARE * root_score, min(_SIBLING_POINTS, root_score / 2))
    return (
        sibling_stats.chars >= _PROSE_CHARS
        and _score_element(sibling, stats) >= threshold > 0
    )


def _is_link_list(element: Element, element_stats: _ElementStats) -> bool:
    is_container = element.is_block and element.tag not in _PARAGRAPH_TAGS | {
        "td",
        "th",
        "tr",
    }
    return is_container and element_stats.link_density > _LIST_LINK_DENSITY


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Some sites wrap the whole page in a form, or in an element with a name like "sidebar-layout".
    Ancestors of the page's main element or headline are therefore exempt from those checks.
    """
    articles = _collect_subtrees(page, _is_article)
    main_elements = [
        e for e in page.elements if "main" in (e.tag, e.attributes.get("role"))
    ]
    wrappers: set[Element] = set()
    for element in main_elements + _find_headlines(page, articles):
        while element and element not in wrappers:
            wrappers.add(element)
            element = element.parent
    # In code blocks, classes such as "comment" are only used for syntax highlighting.
    code_elements = _collect_subtrees(
        page, lambda element: element.tag in ("pre", "code")
    )
    return _collect_subtrees(
        page,
        lambda e: e not in code_elements
        and _is_boilerplate(e, e in wrappers, e in articles),
    )


def _find_headlines(page: Page, articles: set[Element]) -> list[Element]:
    """Return the ``h1`` elements in non-boilerplate content, falling back to every ``h1``.

    Mastheads, sidebars and comment sections often have their own ``h1``.
    """
    headlines = [element for element in page.elements if element.tag == "h1"]
    if len(headlines) < 2:
        return headlines
    content: set[Element] = set()
    for element in page.elements:
        names = _get_class_and_id_words(element)
        is_site_header = "header" in {element.tag, *names} and element not in articles
        is_boilerplate = (
            is_site_header
            or element.tag in _BOILERPLATE_TAGS
            or names & _BOILERPLATE_NAMES
        )
        is_content = element.parent in content or names & _CONTENT_NAMES
        if _is_article(element) or is_content and not is_boilerplate:
            content.add(element)
    return [headline for headline in headlines if headline in content] or headlines


def _collect_subtrees(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the elements matching ``predicate`` and their descendants."""
    matches: set[Element] = set()
    for element in page.elements:
        if element.parent in matches or predicate(element):
            matches.add(element)
    return matches


def _is_boilerplate(element: Element, is_wrapper: bool, in_article: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return not (is_wrapper and element.tag == "form")
    if not element.attributes and element.tag != "header":
        return False
    attributes = element.attributes
    names = _get_class_and_id_words(element)
    if element.tag == "header" or "header" in names:
        return not (in_article and (is_wrapper or element.tag in HEADINGS))
    return bool(
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        or names & _BOILERPLATE_NAMES
        and not is_wrapper
    )


def _is_article(element: Element) -> bool:
    return (
        element.tag in _CONTENT_TAGS or element.attributes.get("role") in _CONTENT_TAGS
    )


def _get_class_and_id_words(element: Element) -> set[str]:
    """Return the words in the class and id, ignoring heading ids since they repeat the text."""
    keys = ("class",) if element.tag in HEADINGS else ("class", "id")
    names = " ".join(element.attributes.get(key, "") for key in keys)
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }
