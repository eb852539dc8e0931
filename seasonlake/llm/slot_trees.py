"""Align a site's page layouts using simple tree matching (Yang, 1991).

The site's most frequent layouts are merged into a seed tree of slots, as in partial tree alignment
(Zhai and Liu, 2005). Each layout is then matched against that tree only. An unmatched node gets a
new slot whose ID is a hash of its position under its matched ancestors. Any number of tasks can
therefore align parts of a site independently, and their slots can be merged by ID.

All traversals are iterative, so tree depth is not bounded by the recursion limit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from seasonlake.llm.html_tree import Page

# One (element kind, name, parent index) tuple per node, with parents before their children.
Layout = tuple[tuple[str, str, int | None], ...]


def signed_hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - 2**63


def extract_layout(page: Page) -> tuple[Layout, list[int]]:
    """Return the page's layout and the layout index of each page node."""
    node_indices = {node: index for index, node in enumerate(page.nodes)}
    return _collapse_repeated_siblings(
        [(n.tag + "!" * n.mark, n.name, node_indices.get(n.parent)) for n in page.nodes]
    )


def _collapse_repeated_siblings(
    elements: Sequence[Sequence],
) -> tuple[Layout, list[int]]:
    """Collapse siblings with the same structure, such as article paragraphs, into one node."""
    shape_ids = [0] * len(elements)
    shape_to_id = {}
    child_shape_ids = defaultdict(list)
    for index, (kind, name, parent) in reversed(list(enumerate(elements))):
        shape = kind, name, *dict.fromkeys(reversed(child_shape_ids.pop(index, ())))
        shape_ids[index] = shape_to_id.setdefault(shape, len(shape_to_id))
        child_shape_ids[parent].append(shape_ids[index])
    layout_indices, key_to_index = [], {}
    for (kind, name, parent), shape in zip(elements, shape_ids, strict=True):
        key = kind, name, None if parent is None else layout_indices[parent], shape
        layout_indices.append(key_to_index.setdefault(key, len(key_to_index)))
    return tuple(key[:3] for key in key_to_index), layout_indices


@dataclass(eq=False, repr=False, slots=True)
class TreeNode:
    """A node in a slot tree or layout tree. ``number`` is its slot ID or layout index."""

    number: int
    label: str
    children: list[TreeNode] = field(default_factory=list)

    @classmethod
    def of(cls, layout: Layout) -> TreeNode:
        nodes = [
            cls(index, f"{kind} {name}") for index, (kind, name, _) in enumerate(layout)
        ]
        for node, (*_, parent) in zip(nodes[1:], layout[1:], strict=True):
            nodes[parent].children.append(node)
        return nodes[0]


def match(slot_root: TreeNode, layout_root: TreeNode) -> dict[TreeNode, TreeNode]:
    """Return a maximum node-to-slot matching that preserves labels, parents and sibling order."""
    pairs = [(slot_root, layout_root)]
    for slot, node in pairs:
        pairs += [
            (a, b) for b in node.children for a in slot.children if a.label == b.label
        ]
    match_sizes, child_matches = {}, {}
    for pair in reversed(pairs):
        child_matches[pair] = _align_siblings(
            *(tree.children for tree in pair), match_sizes
        )
        match_sizes[pair] = 1 + sum(
            match_sizes[child_pair] for child_pair in child_matches[pair]
        )
    matched_pairs = [(slot_root, layout_root)]
    for pair in matched_pairs:
        matched_pairs += child_matches[pair]
    return {node: slot for slot, node in matched_pairs}


def _align_siblings(
    slots: list[TreeNode],
    nodes: list[TreeNode],
    match_sizes: Mapping[tuple[TreeNode, TreeNode], int],
) -> list[tuple[TreeNode, TreeNode]]:
    """Find the order-preserving pairs maximizing total ``match_sizes``; ties go to the earliest."""
    labels = {node.label for node in nodes}
    slots = [slot for slot in slots if slot.label in labels]
    scores = [[0] * (len(nodes) + 1)]
    for slot in slots:
        prev_row, row = scores[-1], [0]
        for index, node in enumerate(nodes):
            row.append(
                max(
                    row[-1],
                    prev_row[index + 1],
                    prev_row[index] + match_sizes.get((slot, node), 0),
                )
            )
        scores.append(row)
    matched_pairs, i, j = [], len(slots), len(nodes)
    while best_score := scores[i][j]:
        if best_score == scores[i - 1][j]:
            i -= 1
        elif best_score == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            matched_pairs.append((slots[i], nodes[j]))
    return matched_pairs


class SlotTree:
    """A site's slot tree, built from ``seeds`` of (layout, page-specific names) pairs.

    Page-specific names, such as the ID ``post-first-snow``, are stripped because no other page
    could match them.
    """

    def __init__(self, seeds: Iterable[tuple[Layout, Collection[str]]]):
        self._root, self._known = TreeNode(0, "body"), {}
        normalized_layouts = {_strip_names(*seed)[0] for seed in seeds}
        # Insert the longest layouts first so that shorter ones can reuse their slots.
        for layout in sorted(
            normalized_layouts, key=lambda layout: (-len(layout), layout)
        ):
            self._known[layout] = self._fill(layout, grow=True)

    def align(self, layout: Layout, page_specific_names: Collection[str]) -> list[int]:
        """Return the slot ID of each layout node without modifying the tree."""
        normalized_layout, layout_indices = _strip_names(layout, page_specific_names)
        slot_ids = self._known.get(normalized_layout) or self._fill(
            normalized_layout, grow=False
        )
        return [slot_ids[index] for index in layout_indices]

    def _fill(self, layout: Layout, grow: bool) -> list[int]:
        queue = [TreeNode.of(layout)]
        slot_ids = [0] * len(layout)
        node_to_slot = match(self._root, queue[0])
        for parent in queue:
            slot, position = node_to_slot[parent], 0
            slot_ids[parent.number] = slot.number
            if not all(child in node_to_slot for child in parent.children):
                siblings = slot.children if grow else list(slot.children)
                label_counts = Counter(sibling.label for sibling in siblings)
                for child in parent.children:
                    if child not in node_to_slot:
                        label_counts[child.label] += 1
                        slot_id = signed_hash(
                            f"{slot.number} {label_counts[child.label]} {child.label}"
                        )
                        node_to_slot[child] = TreeNode(slot_id, child.label)
                        siblings.insert(position, node_to_slot[child])
                    position = siblings.index(node_to_slot[child], position) + 1
            queue += parent.children
        return slot_ids


def _strip_names(layout: Layout, names: Collection[str]) -> tuple[Layout, list[int]]:
    return _collapse_repeated_siblings(
        [(kind, "" if name in names else name, parent) for kind, name, parent in layout]
    )
