"""Pure-Python reference implementation of wrapper induction statistics for one host's pages."""

import json
from collections import Counter, defaultdict
from statistics import fmean

from seasonlake.llm import wrappers
from seasonlake.llm.html_extraction import SEED_LAYOUTS
from seasonlake.llm.html_tree import Node, Page, parse_page
from seasonlake.llm.slot_trees import SlotTree, extract_layout, signed_hash


def extract(*html_docs: str) -> list[str]:
    pages = [
        wrappers.remove_boilerplate_elements(parse_page(html)) for html in html_docs
    ]
    slots = _infer_slots(pages)
    pages_by_version = {
        _page_version(page): page
        for page in sorted(pages, key=_serialize_layout, reverse=True)
    }
    stats_by_slot = _verdicts(list(pages_by_version.values()), slots)
    stats_by_node = {node: stats_by_slot[slot] for node, slot in slots.items()}
    return [wrappers.main_text(page, stats_by_node) for page in pages]


def _page_version(page: Page) -> tuple[str, ...]:
    return tuple(block.text for block in page.blocks)


def _serialize_layout(page: Page) -> str:
    return json.dumps(extract_layout(page)[0], separators=(",", ":"))


def _infer_slots(pages: list[Page]) -> dict[Node, int]:
    layout_counts = Counter(
        layout
        for layout, _ in {
            (_serialize_layout(page), _page_version(page)) for page in pages
        }
    )
    name_counts = Counter(
        name
        for layout in layout_counts.elements()
        for name in {entry[1] for entry in json.loads(layout)}
    )
    rare_names = {
        name
        for name, count in name_counts.items()
        if count <= 2 < layout_counts.total()
    }
    seed_layouts = sorted(
        layout_counts, key=lambda layout: (-layout_counts[layout], layout)
    )[:SEED_LAYOUTS]
    tree = SlotTree((json.loads(layout), rare_names) for layout in seed_layouts)
    slots = {}
    for page in pages:
        layout, positions = extract_layout(page)
        aligned_slots = tree.align(layout, rare_names)
        slots |= {
            node: aligned_slots[pos]
            for node, pos in zip(page.nodes, positions, strict=True)
        }
    return slots


def _verdicts(
    pages: list[Page], slots: dict[Node, int]
) -> dict[int, wrappers.SlotStats]:
    blocks_by_slot = defaultdict(list)
    pages_by_slot = defaultdict(set)
    pages_by_slot_text = defaultdict(set)
    for page_index, page in enumerate(pages):
        for block in page.blocks:
            blocks_by_slot[slot := slots[block.node]].append(block)
            pages_by_slot[slot].add(page_index)
            pages_by_slot_text[slot, block.text].add(page_index)
    max_unique_chars = defaultdict(Counter)
    for page_index, page in enumerate(pages):
        unique_chars = Counter()
        for node, text, link_chars in page.blocks:
            is_unique = len(pages_by_slot_text[slots[node], text]) == 1
            unique_chars[node.container()] += (len(text) - link_chars) * is_unique
        for node, chars in unique_chars.items():
            max_unique_chars[slots[node]][page_index] = max(
                chars, max_unique_chars[slots[node]][page_index]
            )

    def compute_slot_stats(slot: int) -> wrappers.SlotStats:
        block_stats = [
            (text, link_chars, len(pages_by_slot_text[slot, text]))
            for _, text, link_chars in blocks_by_slot[slot]
        ]
        template_threshold = max(
            wrappers.MIN_TEMPLATE_PAGES,
            wrappers.TEMPLATE_RATIO_THRESHOLD * len(pages_by_slot[slot]),
        )
        content_chars = sum(
            len(text) - link_chars
            for text, link_chars, n_pages in block_stats
            if n_pages < wrappers.MIN_TEMPLATE_PAGES
        )
        return wrappers.SlotStats(
            len(pages_by_slot[slot]),
            fmean(max_unique_chars[slot].values() or [0]),
            content_chars
            / max(
                1,
                sum(
                    len(text)
                    for text, _, n_pages in block_stats
                    if n_pages < template_threshold
                ),
            ),
            sum(stats[1] for stats in block_stats)
            > wrappers.LINK_DENSITY_THRESHOLD
            * sum(len(stats[0]) for stats in block_stats),
            frozenset(
                signed_hash(text)
                for text, _, n_pages in block_stats
                if n_pages >= template_threshold
            ),
        )

    return {slot: compute_slot_stats(slot) for slot in set(slots.values())}
