"""Wrapper induction: union-free regular expressions over the tags and text of a site's pages.

A wrapper is a tree of parts, each an element or a text slot. A parsed page is a wrapper that
matches only that page. Two wrappers are generalised by aligning them (Crescenzi, Mecca and
Merialdo, 2001): differing texts become a slot, unmatched parts become optional, and recurring
parts become a repeated group. Alternation is not supported, which keeps alignment cheap.
"""

import json
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import groupby
from zlib import crc32

TEXT_LABEL = "#text"

# The meaning of these elements depends on their position, so siblings with the same label stay
# separate unless their count varies between pages or exceeds MAX_LAYOUT_SIBLINGS.
LAYOUT_TAGS = frozenset("div section article table tbody tr td center".split())
MAX_LAYOUT_SIBLINGS = 16

# Prefix of the placeholders that replace page-specific names.
_PLACEHOLDER = "#"
# Placeholders carry little information, so their matches should not misalign template parts.
_PLACEHOLDER_WEIGHT = 2**-10

AlignedPair = tuple[int | None, int | None]


@dataclass(slots=True, eq=False)
class Part:
    """An element or text slot, with totals over its ``occurrences`` across all its ``pages``.

    ``loops`` holds the (first, last) ranges of ``parts`` that repeat as a group. ``fixed`` holds
    the checksums of texts found in a slot on every page. Only parsed pages have ``blocks``, the
    numbered texts themselves, and ``written``, the original label replaced by a placeholder.
    """

    label: str
    parts: list["Part"] = field(default_factory=list)
    loops: list[tuple[int, int]] = field(default_factory=list)
    optional: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    fixed: set[int] | None = None
    blocks: list[tuple[int, str]] | None = None
    written: str | None = None

    @property
    def tag(self) -> str:
        """The label without the element's name and role."""
        return self.label.partition(" ")[0]

    @property
    def name(self) -> str:
        """The class or id in the label; empty if there is none."""
        return self.label.partition(" ")[2].partition(" ")[0]

    def is_repeated(self, index: int) -> bool:
        """Return whether the child at ``index`` belongs to a repeated group."""
        return any(first <= index <= last for first, last in self.loops)

    def expression(self) -> str:
        """Render the wrapper as a regular expression over ``<tag>``, ``</tag>`` and ``#text``."""
        if self.label == TEXT_LABEL:
            return TEXT_LABEL
        items = [
            f"({p.expression()})?" if p.optional else p.expression() for p in self.parts
        ]
        for first, last in self.loops:
            items[first] = f"({items[first]}"
            items[last] = f"{items[last]})+"
        return f"<{self.tag}>{''.join(items)}</{self.tag}>"


def checksum(text: str) -> int:
    """Pack the text's length and CRC-32 into a single integer."""
    return len(text) << 32 | crc32(text.encode())


def length_of(text_checksum: int) -> int:
    """Return the text length encoded in a :func:`checksum`."""
    return text_checksum >> 32


def collect_labels(wrapper: Part) -> set[str]:
    """Return the labels of all of a wrapper's descendants."""
    return set(_labels(wrapper)).union(
        *(collect_labels(part) for part in wrapper.parts if part.parts)
    )


def generalise_names(element: Part, labels: set[str]) -> Part:
    """Replace the names in the given labels, such as a page's hash or slug, with placeholders.

    Each such element is identified by its tag, role, first child's tag and ordinal among similar
    siblings. It can then be matched across pages while staying distinct from its siblings.
    """
    if not labels:
        return element
    placeholders, ordinals = {}, Counter()
    for part in element.parts:
        if part.label in labels and part.name:
            if part.label not in placeholders:
                tag, _, role = part.label.split(" ")
                child_tag = part.parts[0].tag if part.parts else ""
                ordinals[tag, role, child_tag] += 1
                placeholders[part.label] = (
                    f"{tag} {_PLACEHOLDER}{child_tag}/{ordinals[tag, role, child_tag]} {role}"
                )
            part.written, part.label = part.label, placeholders[part.label]
        generalise_names(part, labels)
    return element


def generalise(wrapper: Part, other: Part, same_pages: bool = False) -> Part:
    """Merge ``other`` into a ``wrapper`` with the same label, in place. Do not reuse ``other``."""
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_pages else wrapper.pages + other.pages
    )
    wrapper.occurrences += other.occurrences
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.optional |= other.optional
    if wrapper.label == TEXT_LABEL:
        if same_pages:
            wrapper.fixed |= other.fixed
        else:
            wrapper.fixed &= other.fixed
        if wrapper.blocks and other.blocks:
            wrapper.blocks += other.blocks
    elif _labels(wrapper) == _labels(other):
        for part, other_part in zip(wrapper.parts, other.parts):
            generalise(part, other_part, same_pages)
        if other.loops and other.loops != wrapper.loops:
            collapse_repeats(wrapper, wrapper.loops + other.loops)
    else:
        _resolve_mismatches(wrapper, other, same_pages)
    return wrapper


def align(element: Part, other: Part) -> list[AlignedPair]:
    """Align two elements' children by label, preserving order and maximising similarity.

    Returns index pairs covering all children of both; an unmatched child is paired with None.
    """
    left, right = element.parts, other.parts
    if _labels(element) == _labels(other):
        return [(i, i) for i in range(len(left))]
    i = j = 0
    pairs: list[AlignedPair] = []
    candidates_by_score = _score_alignment_candidates(left, right)
    score = max(candidates_by_score, default=0.0)
    while score:
        eligible = [
            (a, b, tail_score)
            for a, b, tail_score in candidates_by_score[score]
            if a >= i and b >= j
        ]
        # Break ties by preferring a pair that skips no right parts, or else the last left part.
        a, b, score = min(
            eligible, key=lambda c: (0, c[0]) if c[1] == j else (1, -c[0], c[1])
        )
        pairs += [(unmatched, None) for unmatched in range(i, a)]
        pairs += [(None, unmatched) for unmatched in range(j, b)]
        pairs.append((a, b))
        i, j = a + 1, b + 1
    pairs += [(a, None) for a in range(i, len(left))]
    return pairs + [(None, b) for b in range(j, len(right))]


def similarity_score(element: Part, other: Part) -> float:
    """Return 0 if labels differ, otherwise 1 to 3 based on child label overlap and text length."""
    if element.label != other.label:
        return 0.0
    lengths = sorted(part.chars / part.occurrences + 1 for part in (element, other))
    return 1 + _overlap_coefficient(element, other) + lengths[0] / lengths[1]


def collapse_repeats(element: Part, loops: list[tuple[int, int]]) -> None:
    """Collapse the given ranges of parts, and ranges where a label recurs, into repeated groups.

    A group keeps one part per label. If it has several parts, each is marked optional so that the
    group matches them in any order.
    """
    indices_by_label = defaultdict(list)
    for index, part in enumerate(element.parts):
        indices_by_label[part.label].append(index)
    recurring_spans = [
        (indices[0], indices[-1])
        for indices in indices_by_label.values()
        if len(indices) > 1
        and (
            len(indices) > MAX_LAYOUT_SIBLINGS
            or element.parts[indices[0]].tag not in LAYOUT_TAGS
        )
    ]
    parts, next_index, element.loops = [], 0, []
    for first, last in _merge_spans(loops + recurring_spans):
        members: dict[str, Part] = {}
        for part in element.parts[first : last + 1]:
            if members.setdefault(part.label, part) is not part:
                generalise(members[part.label], part, same_pages=True)
        for part in members.values():
            part.optional |= len(members) > 1
        parts += [*element.parts[next_index:first], *members.values()]
        element.loops.append((len(parts) - len(members), len(parts) - 1))
        next_index = last + 1
    element.parts = parts + element.parts[next_index:]


def dumps(wrapper: Part) -> str:
    """Serialize a wrapper to JSON, omitting page text."""

    def encode_part(part: Part) -> list:
        stats = [
            part.optional,
            part.pages,
            part.occurrences,
            part.chars,
            part.link_chars,
        ]
        if part.label == TEXT_LABEL:
            return [TEXT_LABEL, stats, sorted(part.fixed)]
        return [
            part.label,
            stats,
            [encode_part(child) for child in part.parts],
            part.loops,
        ]

    return json.dumps(encode_part(wrapper), separators=(",", ":"))


def loads(text: str) -> Part:
    """Deserialize a wrapper from the JSON produced by :func:`dumps`."""

    def decode_part(label: str, stats: list, content: list, loops: list = ()) -> Part:
        if label == TEXT_LABEL:
            return Part(TEXT_LABEL, [], [], *stats, set(content))
        return Part(
            label,
            [decode_part(*child) for child in content],
            list(map(tuple, loops)),
            *stats,
        )

    return decode_part(*json.loads(text))


def _labels(element: Part) -> list[str]:
    return [part.label for part in element.parts]


def _overlap_coefficient(element: Part, other: Part) -> float:
    left_labels = set(_labels(element))
    right_labels = set(_labels(other))
    return len(left_labels & right_labels) / max(
        1, min(len(left_labels), len(right_labels))
    )


def _score_alignment_candidates(
    left: list[Part], right: list[Part]
) -> dict[float, list[tuple[int, int, float]]]:
    """Group candidate pairs by the score of the best alignment starting at each pair.

    Each candidate is (left index, right index, score of the remaining alignment). Only parts with
    the same label are compared, and :func:`collapse_repeats` leaves few of those, so the cost
    grows with the sum of the lengths rather than their product.
    """
    indices_by_label = defaultdict(list)
    candidates_by_score = defaultdict(list)
    for b, part in enumerate(right):
        indices_by_label[part.label].append(b)
    # A Fenwick tree of the best scores so far, indexed from the end of the right sequence.
    best_scores = [0.0] * (len(right) + 1)
    for a in reversed(range(len(left))):
        for b in indices_by_label.get(left[a].label, ()):
            tail_score, node = 0.0, len(right) - b - 1
            while node:
                tail_score = max(tail_score, best_scores[node])
                node -= node & -node
            weight = _PLACEHOLDER_WEIGHT if left[a].name.startswith(_PLACEHOLDER) else 1
            score = tail_score + weight * similarity_score(left[a], right[b])
            node = len(right) - b
            while node < len(best_scores):
                best_scores[node] = max(best_scores[node], score)
                node += node & -node
            candidates_by_score[score].append((a, b, tail_score))
    return candidates_by_score


def _resolve_mismatches(wrapper: Part, other: Part, same_pages: bool) -> None:
    pairs = align(wrapper, other)
    parts, unmatched = [], set()
    for i, j in pairs:
        if i is None or j is None:
            unmatched.add(len(parts))
            parts.append(other.parts[j] if i is None else wrapper.parts[i])
        else:
            parts.append(generalise(wrapper.parts[i], other.parts[j], same_pages))
    loops = []
    for side, element in enumerate((wrapper, other)):
        index_map = {pair[side]: index for index, pair in enumerate(pairs)}
        loops += [(index_map[first], index_map[last]) for first, last in element.loops]
    # An unmatched part next to a similar part is a repetition. Other unmatched parts are optional.
    for _, group in groupby(
        range(len(parts)), lambda i: (parts[i].label, _labels(parts[i])[:1])
    ):
        run = list(group)
        if len(run) > 1 and not unmatched.isdisjoint(run):
            loops.append((run[0], run[-1]))
        parts[run[0]].optional |= unmatched.issuperset(run)
    wrapper.parts = parts
    collapse_repeats(wrapper, loops)


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged
