"""Wrapper induction: infer a site's template as a union-free regular expression over its pages' tokens.

The wrapper is initialized from the first page and aligned with each subsequent page. Every mismatch generalizes it
(Crescenzi, Mecca and Merialdo, VLDB 2001):

- different texts at the same position become a text slot, ``#text``;
- consecutive repeats of a sequence become a repeated group, ``(...)+``;
- tokens present on only one side become an optional group, ``(...)?``.

The resulting wrapper matches every page processed so far, and each node of those pages references its pattern.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field
from operator import attrgetter

from fibershift.llm.markup import BOX, TEXT, Node

# Maximum number of siblings in a repeated group, and maximum lookahead in the page on a mismatch. Beyond these
# limits the wrapper lists tokens individually as optional, which is more verbose but still matches.
MAX_GROUP_LENGTH = 4
LOOKAHEAD = 8


@dataclass(slots=True, eq=False)
class Pattern:
    """A wrapper node that matches an element, a text node or, if ``key`` is a tuple of keys, a group of siblings."""

    key: str | tuple
    parts: list[Pattern] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    matches: int = 0
    # Distinct values seen at this position (text patterns only).
    texts: set[str] = field(default_factory=set)

    @property
    def literal(self) -> str | None:
        """The constant text shared by all pages at this position, or None for a variable slot."""
        return next(iter(self.texts)) if len(self.texts) == 1 else None

    def fields(self, parent_key: str | tuple = "") -> list[str | tuple]:
        """Return the parent key of each required text node."""
        if self.key == "#text":
            return [parent_key]
        return [
            key
            for part in self.parts
            if not part.optional
            for key in part.fields(self.key)
        ]

    def __str__(self) -> str:
        body = "".join(map(str, self.parts))
        if self.key == "#text":
            body = self.key if self.literal is None else repr(self.literal)
        elif isinstance(self.key, str):
            body = f"<{self.key}>{body}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def _find_tandem_repeats(keys: list) -> list[tuple]:
    """Return the distinct sequences of two or more keys that repeat consecutively."""
    repeats = (
        tuple(keys[start : start + length])
        for length in range(2, MAX_GROUP_LENGTH + 1)
        for start in range(len(keys) - 2 * length + 1)
        if keys[start : start + length] == keys[start + length : start + 2 * length]
    )
    return list(dict.fromkeys(repeats))


def _group_repeated_unit(pattern: Pattern, unit: tuple) -> None:
    """Replace the first occurrence of the repeating sequence ``unit`` with a group, unless that group already exists."""
    keys = [part.key for part in pattern.parts]
    starts = (
        start
        for start in range(len(keys))
        if tuple(keys[start : start + len(unit)]) == unit
    )
    if unit not in keys and (start := next(starts, None)) is not None:
        members = pattern.parts[start : start + len(unit)]
        optional = all(member.optional for member in members)
        pattern.parts[start : start + len(unit)] = [
            Pattern(unit, members, optional, matches=1)
        ]


def _group_consecutive_nodes(nodes: list[Node]) -> list[list[Node]]:
    return [list(run) for _, run in itertools.groupby(nodes, attrgetter("key"))]


def _group_repeated_siblings(pattern: Pattern, nodes: list[Node]) -> list[list[Node]]:
    """Split siblings into runs of a single token, or of a group that repeats in the page or exists in the wrapper."""
    runs = _group_consecutive_nodes(nodes)
    if len(runs) < 2 or isinstance(pattern.key, tuple):
        return runs
    keys = [run[0].key for run in runs]
    if not (
        units := {
            *(part.key for part in pattern.parts if isinstance(part.key, tuple)),
            *_find_tandem_repeats(keys),
        }
    ):
        return runs
    grouped, start = [], 0
    while start < len(runs):
        candidates = (
            tuple(keys[start : start + length])
            for length in range(2, MAX_GROUP_LENGTH + 1)
        )
        if unit := next((unit for unit in candidates if unit in units), None):
            grouped.append(
                Node(
                    unit,
                    BOX,
                    [node for run in runs[start : start + len(unit)] for node in run],
                )
            )
        else:
            grouped += runs[start]
        start += len(unit) if unit else 1
    for unit in dict.fromkeys(node.key for node in grouped if node.key in units):
        _group_repeated_unit(pattern, unit)
    return _group_consecutive_nodes(grouped)


def _align_patterns(pattern: Pattern, keys: list) -> list[Pattern]:
    """Align ``pattern`` with a page's keys in place and return the matching part for each key.

    On a mismatch, skip ahead on whichever side reaches a match sooner and mark the skipped tokens optional.
    """
    pattern_keys = [part.key for part in pattern.parts]
    if pattern_keys == keys:
        return pattern.parts
    last_index_by_key = {key: index for index, key in enumerate(pattern_keys)}
    merged, matched, pattern_pos = [], [], 0
    for page_pos, key in enumerate(keys):
        skip = (
            pattern_keys.index(key, pattern_pos) - pattern_pos
            if last_index_by_key.get(key, -1) >= pattern_pos
            else None
        )
        if (
            skip is None
            or pattern_keys[pattern_pos]
            in keys[page_pos + 1 : page_pos + min(skip, LOOKAHEAD)]
        ):
            merged.append(Pattern(key, optional=pattern.matches > 0))
        else:
            merged += pattern.parts[pattern_pos : pattern_pos + skip + 1]
            pattern_pos += skip + 1
        matched.append(merged[-1])
    pattern.parts = merged + pattern.parts[pattern_pos:]
    for part in set(pattern.parts).difference(matched):
        part.optional = True
    return matched


def generalize_pattern(pattern: Pattern, node: Node) -> None:
    """Generalize ``pattern`` in place so that it matches ``node``."""
    node.pattern = pattern
    if node.role == TEXT:
        pattern.texts.add(node.text)
    else:
        runs = _group_repeated_siblings(pattern, node.children)
        for part, run in zip(
            _align_patterns(pattern, [run[0].key for run in runs]), runs
        ):
            part.repeated |= len(run) > 1
            for child in run:
                generalize_pattern(part, child)
    pattern.matches += 1
