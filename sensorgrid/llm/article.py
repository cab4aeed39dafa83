"""Extract a page's article text by aligning the page with its host's wrapper (the induced page template)."""

from collections.abc import Callable, Iterator
from itertools import takewhile

from sensorgrid.llm.html_terms import SUSPECT
from sensorgrid.llm.wrappers import TEXT_LABEL, Term, match_children

_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_PROSE_TAGS = _HEADING_TAGS | {TEXT_LABEL, "p", "pre", "blockquote"}
# Number of identical occurrences after which a text or name is considered part of the template.
MIN_OCCURRENCES = 3
_STATIC_TEXT_WEIGHT = 0.05
_DECLARED_ARTICLE_WEIGHT = 10


def extract_article_blocks(page: Term, wrapper: Term | None) -> list[str]:
    """Return the article's text blocks in document order.

    The body is the element whose direct paragraphs contain the most prose across the host's pages. The article is the
    enclosing ``article`` element or, if there is none, the body plus adjacent prose in ``main`` or under the same
    title. The title is included; boilerplate, link lists and static template text are excluded.
    """
    root = _Place.of(page, wrapper or page)
    candidates = [
        place for place in root.walk(_is_not_boilerplate) if not place.is_paragraph()
    ]
    body = max(candidates, key=_Place.merit)
    if not body.merit():
        return []
    body_path = list(body.lineage())
    container = next(
        (place for place in body_path if place.known.tag == "article"), None
    )
    container = container or next(
        place
        for place in body_path
        if not (place.known.repeated or place.known.grouped)
    )
    title = _find_title(root, container)
    region = _find_article_region(container, title)
    body_path_set = set(body_path)
    container_ancestors = set(body_path[body_path.index(container) + 1 :])
    # If a host's pages are all duplicates, the article itself is static, so static text does not imply template text.
    texts = [
        place.known
        for place in body.walk(_is_not_boilerplate)
        if place.known.label == TEXT_LABEL
    ]
    is_dynamic = 2 * sum(text.chars for text in texts if text.literal is None) > sum(
        text.chars for text in texts
    )

    def should_include(place: _Place) -> bool:
        if place in body_path_set:
            return True
        if (
            place.is_furniture()
            or place.is_links()
            or is_dynamic
            and place.is_template()
        ):
            return False
        return place.parent not in container_ancestors or place.continues_article()

    places = [*region.walk(should_include), *(title.walk() if title else ())]
    return [
        text
        for _, text in sorted(
            {block for place in places for block in place.term.blocks}
        )
    ]


def _find_title(root: "_Place", container: "_Place") -> "_Place | None":
    """Return the first ``h1`` in the article or its own header, falling back to the last one before the article."""
    if inner_title := next(filter(_Place.is_title, container.walk()), None):
        return inner_title
    preceding = takewhile(lambda place: place is not container, root.walk())
    return next(filter(_Place.is_title, reversed(list(preceding))), None)


def _find_article_region(container: "_Place", title: "_Place | None") -> "_Place":
    if container.known.tag == "article":
        return container
    has_sibling_title = (
        title and title.parent is container.parent and container.parent.parent
    )
    main_elements = (
        place for place in container.lineage() if place.known.tag == "main"
    )
    return next(main_elements, container.parent if has_sibling_title else container)


class _Place:
    """A page node (``term``) paired with its matching wrapper node (``known``), or with itself if unmatched."""

    def __init__(self, term: Term, wrapper_term: Term, parent: "_Place | None") -> None:
        self.term = term
        self.known = wrapper_term
        self.parent = parent
        self.root = parent.root if parent else self
        self.in_declared_article = wrapper_term.tag in ("article", "main") or bool(
            parent and parent.in_declared_article
        )
        self.children: list[_Place] = []
        self.following: _Place | None = None

    @classmethod
    def of(cls, page: Term, wrapper: Term) -> "_Place":
        stack = [root := cls(page, wrapper, None)]
        while stack:
            if (place := stack.pop()).term.children:
                in_order, moved = match_children(place.known, place.term)
                matched = {j: place.known.children[i] for i, j in in_order + moved}
                place.children = [
                    cls(term, matched.get(j, term), place)
                    for j, term in enumerate(place.term.children)
                ]
                for child, next_sibling in zip(place.children, place.children[1:]):
                    child.following = next_sibling
                stack += place.children
        return root

    def walk(
        self, should_visit: Callable[["_Place"], bool] = bool
    ) -> Iterator["_Place"]:
        stack = [self]
        while stack:
            yield (place := stack.pop())
            stack += filter(should_visit, reversed(place.children))

    def lineage(self) -> Iterator["_Place"]:
        place = self
        while place:
            yield place
            place = place.parent

    def is_paragraph(self) -> bool:
        return self.parent is not None and _is_paragraph(self.known)

    def merit(self) -> float:
        """Score the element by the mean prose length of its direct paragraphs, boosted by article markup."""
        has_article_markup = self.in_declared_article or self.known.derived(_has_title)
        return self.known.derived(_mean_prose_chars) * (
            _DECLARED_ARTICLE_WEIGHT if has_article_markup else 1
        )

    def is_title(self) -> bool:
        if self.known.tag != "h1":
            return False
        boilerplate_ancestors = [
            ancestor for ancestor in self.lineage() if ancestor.is_furniture()
        ]
        if self.in_declared_article:
            return all(
                "header" in ancestor.term.label for ancestor in boilerplate_ancestors
            )
        return not (boilerplate_ancestors or self._opens_with_fixed_text())

    def is_furniture(self) -> bool:
        """Check whether the element is boilerplate according to its markup.

        Elements that contain the article and most of the text, such as a form wrapping the whole page, are exempt.
        An id that only suggests boilerplate is ignored if the host's other pages lack it.
        """
        if not self.term.is_furniture:
            return False
        if (
            self.term.label.endswith(SUSPECT)
            and self.known.seen < MIN_OCCURRENCES <= self.root.known.seen
        ):
            return False
        has_most_text = (
            2 * self.term.chars > self.root.term.chars
            or 2 * self.known.chars > self.root.known.chars
        )
        if not has_most_text or self.known.tag not in (
            "article",
            "div",
            "form",
            "section",
        ):
            return True
        article_tags = (
            ("h1", "main")
            if "comment" in self.term.label
            else ("h1", "main", "article")
        )
        return not any(
            place.known.tag in article_tags and not place.known.repeated
            for place in self.walk()
        )

    def is_links(self) -> bool:
        """Check whether the element is mostly link text. Plain paragraphs and headings are exempt."""
        is_prose = (
            self.known.label == "p"
            or self.known.tag in _HEADING_TAGS
            or self.parent.known.tag in _PROSE_TAGS
        )
        return not is_prose and 2 * self.known.link_chars > self.known.chars

    def is_template(self) -> bool:
        """Check whether the element starts with static text, such as a label, and neither contains nor heads prose."""
        if self.parent.known.tag in _HEADING_TAGS or not self._opens_with_fixed_text():
            return False
        return not (self.known.derived(_has_dynamic_text) or self._heads_prose())

    def continues_article(self) -> bool:
        """Check whether an element adjacent to the body is prose. Outside ``main``, only ``p`` elements count."""
        has_prose = _has_dynamic_text if self.in_declared_article else _has_paragraphs
        return self._heads_prose() or self.known.derived(has_prose)

    def _heads_prose(self) -> bool:
        if self.known.tag not in _HEADING_TAGS:
            return False
        return self.term.grouped or bool(
            self.following and self.following.known.derived(_has_dynamic_text)
        )

    def _opens_with_fixed_text(self) -> bool:
        first_leaf = self.known.derived(_opening)
        return (
            _is_static_text(first_leaf)
            and 2 * first_leaf.seen >= self.parent.known.seen
        )


def _is_not_boilerplate(place: _Place) -> bool:
    return not place.is_furniture()


def _is_paragraph(term: Term) -> bool:
    """Check whether a term has a prose tag or is a repeated element that contains only text."""
    return (
        term.tag in _PROSE_TAGS
        or term.repeated
        and all(child.label == TEXT_LABEL for child in term.children)
    )


def _is_repeated_record(term: Term) -> bool:
    """Check whether a term is a repeated container, such as a comment or teaser.

    List items count only if they are absent from some pages.
    """
    is_container = term.tag in ("article", "div") or term.tag == "li" and term.optional
    return (
        is_container
        and term.repeated
        and not _is_paragraph(term)
        and not any(x.tag == "h2" for x in term.children)
    )


def _is_content(term: Term) -> bool:
    return not term.is_furniture and 2 * term.link_chars <= term.chars


def _iter_content_terms(term: Term) -> Iterator[Term]:
    return term.walk(lambda node: _is_content(node) and not _is_repeated_record(node))


def _has_dynamic_text(term: Term) -> bool:
    return any(
        node.label == TEXT_LABEL and not _is_static_text(node)
        for node in _iter_content_terms(term)
    )


def _has_paragraphs(term: Term) -> bool:
    return any(
        node.tag == "p" and _has_dynamic_text(node)
        for node in _iter_content_terms(term)
    )


def _opening(term: Term) -> Term:
    while term.children:
        term = term.children[0]
    return term


def _has_title(term: Term) -> bool:
    return any(child.tag == "h1" for child in term.children)


def _mean_prose_chars(term: Term) -> float:
    descendants = (
        node
        for child in term.children
        if _is_paragraph(child)
        for node in child.walk(_is_content)
    )
    texts = (node for node in descendants if node.label == TEXT_LABEL)
    return (
        sum(
            (x.chars - x.link_chars)
            * (_STATIC_TEXT_WEIGHT if _is_static_text(x) else 1)
            for x in texts
        )
        / term.seen
    )


def _is_static_text(text: Term) -> bool:
    return text.literal is not None and text.seen >= MIN_OCCURRENCES
