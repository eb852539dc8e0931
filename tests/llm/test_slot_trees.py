import random
from functools import cache

from seasonlake.llm.slot_trees import SlotTree, TreeNode, match


def random_layout(rng: random.Random, size: int) -> tuple:
    return ("body", "", None), *(
        (rng.choice("ab"), "", rng.randrange(n)) for n in range(1, size)
    )


@cache
def largest_mapping(left: tuple[TreeNode, ...], right: tuple[TreeNode, ...]) -> int:
    """Return the maximum matching size using the recursive definition of simple tree matching."""
    if not left or not right:
        return 0
    candidates = [largest_mapping(left[1:], right), largest_mapping(left, right[1:])]
    if left[0].label == right[0].label:
        descendant_matches = largest_mapping(
            tuple(left[0].children), tuple(right[0].children)
        )
        candidates.append(1 + descendant_matches + largest_mapping(left[1:], right[1:]))
    return max(candidates)


def test_match_finds_maximum_matching():
    rng = random.Random(37)
    for _ in range(200):
        slot_root, layout_root = (
            TreeNode.of(random_layout(rng, rng.randrange(1, 30))) for _ in range(2)
        )
        matched = match(slot_root, layout_root)
        assert all(node.label == slot.label for node, slot in matched.items())
        assert (
            len(set(matched.values()))
            == len(matched)
            == largest_mapping((slot_root,), (layout_root,))
        )


def test_trees_with_same_seed_layouts_assign_same_slot_ids():
    rng = random.Random(38)
    layouts = [(random_layout(rng, 15), ()) for _ in range(60)]
    tree = SlotTree(layouts[:5])
    for layout in layouts:
        slots = tree.align(*layout)
        assert slots == SlotTree(reversed(layouts[:5])).align(*layout)
        assert all(
            slots[parent] != slots[i] for i, (*_, parent) in enumerate(layout[0]) if i
        )
