"""Wrapper induction with union-free regular expressions over tags and text (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialized from one page and generalised by aligning more pages with it. A text mismatch becomes a slot.
A tag mismatch becomes a repeated group if it repeats the preceding terms, and an optional group otherwise. Because
elements nest, the expression is stored as a tree and an alignment never crosses an end tag. All traversals are
iterative, so nesting depth is unlimited.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import TypeVar

TEXT_LABEL = "#text"

Value = TypeVar("Value")
Matches = list[tuple[int, int]]

# Siblings with these tags and the same label count as repeats regardless of their content.
_PARAGRAPH_TAGS = frozenset(
    {TEXT_LABEL, "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote"}
)


@dataclass(eq=False)
class Term:
    """An element or text node in a wrapper tree, with statistics from the pages merged into it.

    `literal` is the checksum of the text while it is identical on all pages. `grouped` means that the term is in the
    same repeated group as its previous sibling. `blocks` holds the numbered text blocks of a single page.
    """

    label: str
    is_furniture: bool = False
    optional: bool = False
    repeated: bool = False
    grouped: bool = False
    literal: int | None = None
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    children: list["Term"] = field(default_factory=list)
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def tag(self) -> str:
        """The label without its CSS class."""
        return self.label.partition(".")[0]

    def walk(self, predicate: Callable[["Term"], bool] = bool) -> Iterator["Term"]:
        """Yield this term and its descendants in document order, skipping subtrees whose root fails `predicate`."""
        stack = [self]
        while stack:
            if predicate(term := stack.pop()):
                yield term
                stack += reversed(term.children)

    def size(self) -> int:
        """Return the number of terms in this subtree."""
        return sum(1 for _ in self.walk())

    def derived(self, compute: Callable[["Term"], Value]) -> Value:
        """Return ``compute(self)``. The result must depend only on this term, as subclasses may cache it."""
        return compute(self)

    def expression(self, slots: bool = True) -> str:
        """Render a human-readable regular expression. With `slots`, text that never varied is shown as ``#fixed``."""
        parts, stack = [], [self]
        while stack:
            if isinstance(part := stack.pop(), str):
                parts.append(part)
            else:
                stack += reversed(part._spelled(slots))
        return "".join(parts)

    def _spelled(self, slots: bool) -> list["Term | str"]:
        """Return this term's expression tokens, with its children left unexpanded."""
        if self.label == TEXT_LABEL:
            body = ["#fixed" if slots and self.literal is not None else TEXT_LABEL]
        else:
            groups: list[list[Term]] = []
            for child in self.children:
                if not (child.grouped and groups):
                    groups.append([])
                groups[-1].append(child)
            inner = (
                part
                for group in groups
                for part in (group if len(group) == 1 else ["(", *group, ")+"])
            )
            body = [f"<{self.label}>", *inner, "</>"]
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return ["(", *body, f"){quantifier}"] if quantifier else body

    def to_json(self) -> str:
        """Serialize the terms in document order, each with its child count. Page text is omitted."""
        terms = [
            [*list(vars(term).values())[:-2], len(term.children)]
            for term in self.walk()
        ]
        return json.dumps(terms, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        """Deserialize a wrapper produced by `to_json`."""
        stack: list[Term] = []
        for *values, n_children in reversed(json.loads(text)):
            stack.append(cls(*values, [stack.pop() for _ in range(n_children)]))
        return stack[0]


class FrozenTerm(Term):
    """A wrapper used only for matching. Derived values are cached, so wide wrappers are not rescanned for each page."""

    @cached_property
    def _values(self) -> dict:
        return {}

    def derived(self, compute: Callable[[Term], Value]) -> Value:
        if compute not in self._values:
            self._values[compute] = compute(self)
        return self._values[compute]


def generalise(wrapper: Term, sample: Term) -> None:
    """Generalise `wrapper` in place so that it also matches `sample`. The sample is consumed and must not be reused."""
    stack = [(wrapper, sample)]
    wrapper.grouped |= sample.grouped
    while stack:
        stack += _merge_terms(*stack.pop())


def _merge_terms(wrapper: Term, sample: Term) -> list[tuple[Term, Term]]:
    """Merge two terms and align their children. Return the child pairs that still need to be merged."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.literal = wrapper.literal if wrapper.literal == sample.literal else None
    wrapper.seen += sample.seen
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    wrapper.blocks += sample.blocks
    if not wrapper.children and not sample.children:
        return []
    merged = []
    matched = []
    in_wrapper_group = False
    in_sample_group = False
    for wrapper_child, sample_child in reversed(align_children(wrapper, sample)):
        in_wrapper_group = wrapper_child.grouped if wrapper_child else in_wrapper_group
        in_sample_group = sample_child.grouped if sample_child else in_sample_group
        term = wrapper_child or sample_child
        if wrapper_child and sample_child:
            matched.append((wrapper_child, sample_child))
        else:
            term.optional = True
        term.grouped = in_wrapper_group or in_sample_group
        merged.append(term)
    wrapper.children = merged[::-1]
    return matched


def fold_repeats(siblings: list[Term]) -> list[Term]:
    """Collapse one page's siblings into an expression. A term that repeats an earlier one closes a repeated group."""
    folded: list[Term] = []
    visits: list[int] = []
    indices_by_label: dict[str, list[int]] = {}
    for term in siblings:
        candidates = indices_by_label.setdefault(term.label, [])
        idx = next(
            (
                idx
                for idx in reversed(candidates)
                if _is_repeated_block(folded[idx], term)
            ),
            len(folded),
        )
        if idx == len(folded):
            folded.append(term)
            candidates.append(idx)
        else:
            generalise(folded[idx], term)
            folded[idx].repeated |= idx == visits[-1]
            for member in folded[idx + 1 : visits[-1] + 1]:
                member.grouped = True
        visits.append(idx)
    if any(term.grouped for term in folded):
        _mark_optional_members(folded, visits)
    return folded


def _mark_optional_members(folded: list[Term], visits: list[int]) -> None:
    """Mark a group member as optional unless it appears in every repetition of the group."""
    group_start = [0] * len(folded)
    for idx, term in enumerate(folded):
        group_start[idx] = group_start[idx - 1] if term.grouped else idx
    repetitions = [1] * len(folded)
    occurrences = [0] * len(folded)
    for prev_idx, idx in zip([-1, *visits], visits):
        repetitions[group_start[idx]] += idx < prev_idx
        occurrences[idx] += idx != prev_idx
    for idx, term in enumerate(folded):
        term.optional = occurrences[idx] < repetitions[group_start[idx]]


def _is_repeated_block(earlier: Term, later: Term) -> bool:
    return earlier.tag in _PARAGRAPH_TAGS or _path_similarity(earlier, later) > 0.5


def _path_similarity(left: Term, right: Term) -> float:
    """Return the Jaccard similarity of two terms' child and grandchild label paths."""
    return _jaccard_similarity(_paths(left), _paths(right))


def _paths(term: Term) -> set[tuple[str, str]]:
    return {
        (child.label, node.label)
        for child in term.children
        for node in (child, *child.children)
    }


def _jaccard_similarity(left: set, right: set) -> float:
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared) if left or right else 1.0


def align_children(
    wrapper: Term, sample: Term
) -> list[tuple[Term | None, Term | None]]:
    """Pair the children of both terms in wrapper order using `match_children`. Unmatched children pair with None."""
    left, right = wrapper.children, sample.children
    if _have_same_labels(left, right):
        return list(zip(left, right))
    in_order, moved = match_children(wrapper, sample)
    moved_partners = {i: right[j] for i, j in moved}
    moved_right = {j for _, j in moved}
    pairs, next_left, next_right = [], 0, 0
    for i, j in [*in_order, (len(left), len(right))]:
        pairs += [(left[idx], moved_partners.get(idx)) for idx in range(next_left, i)]
        pairs += [
            (None, right[idx]) for idx in range(next_right, j) if idx not in moved_right
        ]
        pairs += zip(left[i : i + 1], right[j : j + 1])
        next_left, next_right = i + 1, j + 1
    return pairs


def match_children(wrapper: Term, sample: Term) -> tuple[Matches, Matches]:
    """Match children with equal labels, preferring similar content. Return the in-order and the moved index pairs.

    Terms from different templates never appear on the same page, so their order in a wrapper is arbitrary. A term
    outside a repeated group may therefore move past optional terms, which keeps its statistics in a single node.
    """
    left, right = wrapper.children, sample.children
    if _have_same_labels(left, right):
        return [(idx, idx) for idx in range(len(right))], []
    indices_by_label = wrapper.derived(_places)
    candidates = sorted(
        idx
        for label in {term.label for term in right}
        for idx in indices_by_label.get(label, ())
    )
    in_order = _find_ordered_matches(left, right, candidates, range(len(right)))
    if len(in_order) == min(len(candidates), len(right)):
        return in_order, []

    anchors = [
        (i, j) for i, j in in_order if not (left[i].optional or right[j].optional)
    ]
    movable = [
        j
        for j in range(len(right))
        if not any(term.grouped for term in right[j : j + 2])
    ]
    unmatched: dict[tuple[int, str], tuple[list[int], list[int]]] = {}
    for side, (terms, indices) in enumerate([(left, candidates), (right, movable)]):
        matched = {match[side] for match in in_order}
        bounds = [anchor[side] for anchor in anchors]
        for idx in indices:
            if idx not in matched:
                unmatched.setdefault(
                    (bisect_left(bounds, idx), terms[idx].label), ([], [])
                )[side].append(idx)
    return in_order, [
        match
        for sides in unmatched.values()
        if all(sides)
        for match in _find_ordered_matches(left, right, *sides)
    ]


def _have_same_labels(left: list[Term], right: list[Term]) -> bool:
    return len(left) == len(right) and [term.label for term in left] == [
        term.label for term in right
    ]


def _places(term: Term) -> dict[str, list[int]]:
    indices_by_label: dict[str, list[int]] = {}
    for idx, child in enumerate(term.children):
        indices_by_label.setdefault(child.label, []).append(idx)
    return indices_by_label


def _find_ordered_matches(
    left: list[Term], right: list[Term], rows: Sequence[int], columns: Sequence[int]
) -> Matches:
    """Return the optimal alignment of `left` at indices `rows` with `right` at indices `columns`.

    The result is exact, although only pairs with equal labels are visited.
    """
    labels = {left[i].label for i in rows}
    by_label = {}
    for j in reversed(columns):
        if right[j].label in labels:
            by_label.setdefault(right[j].label, []).append((j, _paths(right[j])))
    # Pareto frontier of match chains: a chain that ends later in `right` is kept only if it scores higher.
    ends, scores, chains = [-1], [0.0], [None]
    for i in rows:
        left_paths = left[i].derived(_paths)
        for j, right_paths in by_label.get(left[i].label, ()):
            pos = bisect_left(ends, j)
            score = scores[pos - 1] + 0.1 + _jaccard_similarity(left_paths, right_paths)
            if score > scores[bisect_right(ends, j, pos) - 1]:
                dominated = slice(pos, bisect_right(scores, score, pos))
                ends[dominated], scores[dominated], chains[dominated] = (
                    [j],
                    [score],
                    [((i, j), chains[pos - 1])],
                )
    matches, chain = [], chains[-1]
    while chain:
        match, chain = chain
        matches.append(match)
    return matches[::-1]
