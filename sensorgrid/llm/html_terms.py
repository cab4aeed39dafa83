"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

import re
import zlib
from collections import Counter
from collections.abc import Container
from html import unescape

from sensorgrid.llm.wrappers import TEXT_LABEL, Term, fold_repeats

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav noscript ol p pre section summary table td template th tr
    ul""".split()
)
_BREAK_TAGS = frozenset("body br head hr html tbody tfoot thead".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    tag: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}) for tag in group
} | {"tr": {"td", "th", "tr"}}

# Tags, and words in a class, id or role, that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form header iframe menu nav noscript select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# An id that combines boilerplate words with only these words marks boilerplate. With any other word, as in
# social-impact, it may be a content anchor.
_LAYOUT_WORDS = frozenset(
    """area bar block bottom box container form left links list main page panel post posts primary reader right section
    site thread top user wrap wrapper""".split()
)
_TEXT_TAGS = frozenset("h2 h3 h4 h5 h6 dt".split())
_ANCHOR_TAGS = _TEXT_TAGS | {
    "article",
    "blockquote",
    "figure",
    "li",
    "p",
    "pre",
    "section",
}
# Label suffixes for elements that the markup identifies as definite or possible boilerplate, respectively.
FURNITURE, SUSPECT = "furniture", "suspect"
# Classes such as has-sidebar or tag-cookies describe the article and do not indicate boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*"
)


def extract_element_names(html: str) -> set[str]:
    """Return the element names that `parse_page` would use in this page's labels."""
    tags = {
        (tag.lower(), attributes)
        for *_, tag, attributes in _MARKUP_PATTERN.findall(html)
        if attributes
    }
    return {
        _describe_element(tag, attributes)[0]
        for tag, attributes in tags
        if tag in _BLOCK_TAGS
    }


def wrapper_names(wrapper: Term) -> set[str]:
    """Return the element names used in a wrapper's labels."""
    return {name for term in wrapper.walk() for name in term.label.split(".")[1:2]}


def parse_page(html: str, names: Container[str] | None = None) -> Term:
    """Parse a page into a `Term` expression that matches only this page and holds its text nodes.

    Scripts, styles and comments are skipped and inline markup is stripped. A text node runs from one block tag or line
    break to the next, with character references decoded and whitespace collapsed. Missing and unmatched end tags are
    tolerated. Each element is labelled with its tag and its first class or id. If a template's `names` are given, any
    other name is omitted from the labels.
    """
    builder = _PageBuilder(names)
    tokens = iter(_MARKUP_PATTERN.split(html))
    builder.add_text(next(tokens))
    for _, closing_slash, tag, attributes, text in zip(
        tokens, tokens, tokens, tokens, tokens
    ):
        if tag:
            builder.add_tag(tag.lower(), attributes, bool(closing_slash))
        if text:
            builder.add_text(text)
    return builder.finish()


class _PageBuilder:
    def __init__(self, names: Container[str] | None) -> None:
        self._names = names
        self._open = [Term("page")]
        self._tags = [""]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_blocks = self._link_chars = 0
        self._in_link = self._has_own_words = False
        # The open inline tags, if any, that suppress their text (_muted_by) or only flag it as boilerplate (_doubted_by).
        self._muted_by: str | None = None
        self._doubted_by: str | None = None

    def add_text(self, text: str) -> None:
        if not self._muted_by:
            self._pieces.append(unescape(text))
            n_chars = len(self._pieces[-1].strip())
            self._link_chars += self._in_link * n_chars
            self._has_own_words |= n_chars > 0 and not self._doubted_by

    def add_tag(self, tag: str, attributes: str, is_end_tag: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
            self._muted_by = self._doubted_by = None
            if is_end_tag:
                self._end_element(tag)
            else:
                self._start_element(tag, attributes)
        elif tag in _BREAK_TAGS:
            self._end_text()
        else:
            if tag == "a":
                self._in_link = not is_end_tag and "href" in attributes.lower()
            if is_end_tag:
                self._muted_by = None if tag == self._muted_by else self._muted_by
                self._doubted_by = None if tag == self._doubted_by else self._doubted_by
            elif not (
                self._muted_by
                or tag in _VOID_TAGS
                or attributes.endswith("/")
                or self._tags[-1] == "pre"
            ):
                _, marker, is_hidden = _describe_element(tag, attributes)
                self._muted_by = tag if is_hidden or tag in _BOILERPLATE_TAGS else None
                self._doubted_by = self._doubted_by or (
                    tag if marker == FURNITURE else None
                )

    def finish(self) -> Term:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        self._open[0].children = fold_repeats(self._open[0].children)
        return self._open[0]

    def _start_element(self, tag: str, attributes: str) -> None:
        while self._tags[-1] == "p" or self._tags[-1] in _IMPLICITLY_CLOSED_TAGS.get(
            tag, ()
        ):
            self._close()
        name, marker, _ = _describe_element(tag, attributes)
        if self._names is not None and name not in self._names:
            name = ""
            marker = "" if marker == SUSPECT else marker
        self._open.append(
            Term(
                f"{tag}.{name}.{marker}".rstrip("."),
                bool(marker) or tag in _BOILERPLATE_TAGS,
            )
        )
        self._tags.append(tag)
        self._n_open[tag] += 1

    def _end_element(self, tag: str) -> None:
        if self._n_open[tag]:
            self._in_link = False
            while self._close() != tag:
                pass

    def _close(self) -> str:
        term = self._open.pop()
        if len(term.children) > 1:
            term.children = fold_repeats(term.children)
        self._append(term)
        self._n_open[self._tags[-1]] -= 1
        return self._tags.pop()

    def _end_text(self) -> None:
        """Flush buffered text, dropping it if it is all inline boilerplate. Boilerplate within a sentence is kept."""
        if not self._pieces:
            return
        if self._has_own_words:
            text = " ".join("".join(self._pieces).split())
            counts = {
                "chars": len(text),
                "link_chars": min(self._link_chars, len(text)),
            }
            self._append(
                Term(
                    TEXT_LABEL,
                    literal=zlib.crc32(text.encode()),
                    blocks=[(self._n_blocks, text)],
                    **counts,
                )
            )
            self._n_blocks += 1
        self._pieces, self._link_chars, self._has_own_words = [], 0, False

    def _append(self, term: Term) -> None:
        parent = self._open[-1]
        parent.children.append(term)
        parent.chars += term.chars
        parent.link_chars += term.link_chars


def _describe_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's first class or id without digits, its boilerplate marker if any, and whether it is hidden."""
    attributes = attributes.lower()
    if not any(name in attributes for name in ("class", "id", "role", "style")):
        return "", "", False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, element_id, role = (
        _DESCRIPTIVE_CLASS_PATTERN.sub("", values.get(name, ""))
        for name in ("class", "id", "role")
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = re.sub(r"[\d.]", "", "".join(f"{classes} {element_id} {role}".split()[:1]))
    return (
        name,
        (
            FURNITURE
            if is_hidden
            else _classify_boilerplate(
                tag, _words(f"{classes} {role}"), _words(element_id)
            )
        ),
        is_hidden,
    )


def _classify_boilerplate(tag: str, class_words: set[str], id_words: set[str]) -> str:
    if tag in ("main", "h1"):
        return ""
    if class_words & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag in _TEXT_TAGS or not id_words & _BOILERPLATE_WORDS:
        return ""
    if id_words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS:
        return FURNITURE
    return "" if tag in _ANCHOR_TAGS else SUSPECT


def _words(names: str) -> set[str]:
    return {word.rstrip("0123456789") for word in re.split(r"[\W_]+", names)} - {""}
