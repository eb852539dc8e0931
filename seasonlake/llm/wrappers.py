"""Extract the main text of a page using its site's wrapper (per-slot text statistics).

Text that appears in the same slot on nearly all pages is template text. Slots with variable text
hold content. The container with the most content is the core of the article, which is extended with
neighbours that contain variable prose. An element whose name suggests boilerplate is classified by
the same statistics: it is removed if the site fills it with links or repeated text, and kept if it
is variable prose within the article.

Adverts and comments vary between pages too, so they are detected by their markup or position.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from seasonlake.llm.furniture import BoilerplateSignal
from seasonlake.llm.html_tree import HEADING_TAGS, CONTENT_TAGS, Block, Node, Page
from seasonlake.llm.slot_trees import signed_hash

# Template text must appear in its slot on this fraction, and this number, of the pages using the slot.
TEMPLATE_RATIO_THRESHOLD = 0.8
MIN_TEMPLATE_PAGES = 3
# A slot is navigation if more than this fraction of its text is link text.
LINK_DENSITY_THRESHOLD = 0.6

# Minimum mean number of variable characters for a neighbour to be included in the article.
_NEIGHBOUR_CHARS = 30
# A suspected boilerplate container needs this many times more content to be chosen as the article.
_BOILERPLATE_PENALTY = 4
# Elements that introduce the content after them and are often identical across articles.
_CAPTION_TAGS = HEADING_TAGS | {"caption", "dt", "summary", "th"}


class SlotStats(NamedTuple):
    """Statistics for one slot, computed over the ``pages`` of a site that have text in it.

    ``content`` is the mean number of variable characters in the slot's paragraphs. ``templates`` are
    the hashes of its template texts, and ``prose`` is the fraction of its remaining text that is
    neither link text nor repeated on ``MIN_TEMPLATE_PAGES`` pages.
    """

    pages: int
    content: float
    prose: float
    is_links: bool
    templates: frozenset[int]


def remove_boilerplate_elements(page: Page) -> Page:
    """Return the page without the blocks of elements explicitly marked as boilerplate.

    Article headers are kept. So are elements that wrap the article, or its title and most of the
    text, such as a form around the whole page.
    """
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.node] += len(block.text) - block.link_chars
    for node in reversed(page.nodes[1:]):
        char_counts[node.parent] += char_counts[node]
    with_h1 = page.around(lambda node: node.tag == "h1")
    with_heading = page.around(lambda node: node.tag in HEADING_TAGS)
    in_article = page.under(lambda node: node.tag in ("article", "main"))
    with_article = page.around(
        lambda n: n.tag == "main" or (n.tag == "article" and n in with_h1)
    )

    def is_boilerplate(node: Node) -> bool:
        if node.mark != BoilerplateSignal.DECLARED or node in with_article:
            return False
        has_most_text = 2 * char_counts[node] > char_counts[page.nodes[0]]
        if node.tag == "header":
            return not (node in with_heading and node in in_article)
        if node.tag == "article":
            return not (node in with_heading and has_most_text)
        return not (
            node in with_h1
            and (node in in_article or (has_most_text and not with_article))
        )

    boilerplate = page.under(is_boilerplate)
    return Page(
        page.nodes, [block for block in page.blocks if block.node not in boilerplate]
    )


def main_text(page: Page, slot_stats: Mapping[Node, SlotStats]) -> str:
    """Extract the article from :func:`remove_boilerplate_elements` output, joined by blank lines."""
    suspect_nodes = page.under(
        lambda node: BoilerplateSignal.NONE < node.mark < BoilerplateSignal.DECLARED
    )
    for tag in ("main", "article"):
        inner_nodes = page.under(lambda node, tag=tag: node.tag == tag)
        inner_blocks = [block for block in page.blocks if block.node in inner_nodes]
        outer_blocks = [
            b
            for b in page.blocks
            if b.node not in inner_nodes and b.node not in suspect_nodes
        ]
        if inner_blocks and (
            3 * _count_chars(inner_blocks) >= _count_chars(outer_blocks)
            or _has_h1(inner_blocks)
        ):
            page = Page(page.nodes, inner_blocks)
    return "\n\n".join(
        block.text
        for block in _PageExtractor(page, slot_stats, suspect_nodes).article()
    )


def _count_chars(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _has_h1(blocks: Iterable[Block]) -> bool:
    return any(block.node.tag == "h1" for block in blocks)


def _spans(page: Page) -> dict[Node, range]:
    """Map each node that contains blocks to the range of their indices."""
    starts, stops = {}, {}
    for i, block in enumerate(page.blocks):
        starts.setdefault(block.node, i)
        stops[block.node] = i + 1
    for node in reversed(page.nodes[1:]):
        if node in starts:
            starts[node.parent] = min(
                starts[node], starts.get(node.parent, starts[node])
            )
            stops[node.parent] = max(stops[node], stops.get(node.parent, 0))
    return {node: range(start, stops[node]) for node, start in starts.items()}


class _PageExtractor:
    """Extracts one page's article using its site's slot statistics. Blocks are referenced by index."""

    def __init__(
        self, page: Page, slot_stats: Mapping[Node, SlotStats], suspect_nodes: set[Node]
    ):
        self._page = page
        self._blocks = page.blocks
        self._spans = _spans(page)
        self._verdicts = slot_stats
        self._suspects = suspect_nodes
        self._containers = [block.node.container() for block in page.blocks]
        self._is_template = [
            signed_hash(b.text) in slot_stats[b.node].templates for b in page.blocks
        ]
        # Per-block score: variable prose characters minus all other characters.
        self._leads = [
            (
                0
                if node.tag in HEADING_TAGS
                else len(text) * (2 * slot_stats[node].prose * (not is_template) - 1)
            )
            for (node, text, _), is_template in zip(
                page.blocks, self._is_template, strict=True
            )
        ]

    def article(self) -> list[Block]:
        if not (core := self._core()):
            return []
        core_lineage = set(core.lineage())
        if self._suspects:
            self._suspects = self._page.under(
                lambda node: BoilerplateSignal.NONE
                < node.mark
                < BoilerplateSignal.DECLARED
                and node not in core_lineage
            )
        if article_node := next(
            (node for node in core.lineage() if node.tag == "article"), None
        ):
            span = self._spans[article_node]
        else:
            span = self._from_headline(
                self._with_neighbours(_expand_to_sibling_sections(core))
            )
        return self._content(
            self._without_furniture(span, is_marked_article=bool(article_node))
        )

    def _core(self) -> Node | None:
        """Return the container whose slot has the most content, breaking ties by length, then order."""
        char_counts = Counter()
        for i, (_, text, link_chars) in enumerate(self._blocks):
            char_counts[self._containers[i]] += (
                0 if self._is_template[i] else len(text) - link_chars
            )
        if self._suspects:
            with_heading = self._page.around(lambda node: node.tag in HEADING_TAGS)
            excluded = self._page.under(
                lambda node: node.mark == BoilerplateSignal.NAMED
                and node not in with_heading
            )
            if any(self._is_headline(i) for i in range(len(self._blocks))):
                with_h1 = self._page.around(lambda node: node.tag == "h1")
                excluded |= self._page.under(
                    lambda n: n.mark == BoilerplateSignal.NAMED and n not in with_h1
                )
            candidates = {
                block.node.container()
                for block in self._blocks
                if block.node not in excluded
            }
            char_counts = {
                node: chars for node, chars in char_counts.items() if node in candidates
            }

        def score_container(node: Node) -> tuple[float, int]:
            penalty = _BOILERPLATE_PENALTY if node in self._suspects else 1
            return self._verdicts[node].content / penalty, char_counts[node]

        return max(char_counts, key=score_container, default=None)

    def _is_headline(self, index: int, tags: Iterable[str] = ("h1",)) -> bool:
        """Check for a non-template heading. In suspected boilerplate, it must be known to vary."""
        node = self._blocks[index].node
        is_reliable = (
            node not in self._suspects
            or self._verdicts[node].pages >= MIN_TEMPLATE_PAGES
        )
        return node.tag in tags and is_reliable and not self._is_template[index]

    def _with_neighbours(self, node: Node) -> range:
        """Extend the span of ``node`` with prose from neighbouring containers nested no deeper.

        The depth limit excludes comment threads. The search moves up the tree as long as the span
        covers all of the current ancestor's text.
        """
        span, depth = self._spans[node], node.depth
        headlines = [i for i in range(len(self._blocks)) if self._is_headline(i)]
        headline_index = max((i for i in headlines if i < span.stop), default=-1)
        for parent in node.lineage():
            if (parent_span := self._spans[parent]) == span:
                continue
            groups = defaultdict(list)
            preceding = range(max(parent_span.start, headline_index), span.start)
            for i in (*preceding, *range(span.stop, parent_span.stop)):
                container = self._containers[i]
                block_node = self._blocks[i].node
                if container.depth <= depth and (
                    container is not parent or block_node.tag in CONTENT_TAGS
                ):
                    groups[container] += [i] * (
                        max(block_node.mark, container.mark) < BoilerplateSignal.NAMED
                    )
            for container, group in groups.items():
                has_content = self._verdicts[container].content >= _NEIGHBOUR_CHARS
                if has_content and sum(self._leads[i] for i in group) > 0:
                    span = range(
                        min(span.start, group[0]), max(span.stop, group[-1] + 1)
                    )
            if span != parent_span or headline_index in span:
                break
            depth = parent.depth
        return span

    def _from_headline(self, span: range) -> range:
        """Extend the span back to the nearest ``h1``, or else to a heading directly before it."""
        if _has_h1(self._blocks[i] for i in span):
            return span
        starts = [i for i in range(span.start) if self._is_headline(i)]
        if (
            not starts
            and span.start
            and self._is_headline(span.start - 1, HEADING_TAGS)
        ):
            starts = [span.start - 1]
        return range(max(starts, default=span.start), span.stop)

    def _without_furniture(self, span: range, is_marked_article: bool) -> list[int]:
        """Drop suspected boilerplate that is not variable prose, and ``NAMED`` nodes at the edges."""
        if not self._suspects:
            return list(span)
        prefix_sums = [0, *accumulate(self._leads)]
        unflagged = [i for i in span if self._blocks[i].node not in self._suspects]

        def is_boilerplate(node: Node) -> bool:
            if (
                not node.mark
                or node not in self._suspects
                or not (node_span := self._spans.get(node))
            ):
                return False
            has_enough_pages = (
                self._verdicts[self._blocks[node_span[-1]].node].pages
                >= MIN_TEMPLATE_PAGES
            )
            in_article = (
                unflagged and unflagged[0] < node_span.start < unflagged[-1]
            ) or (is_marked_article and (has_enough_pages or node.tag == "section"))
            return prefix_sums[node_span.stop] < prefix_sums[node_span.start] or (
                node.mark == BoilerplateSignal.NAMED and not in_article
            )

        def is_title(index: int) -> bool:
            return index == span.start and self._blocks[index].node.tag in HEADING_TAGS

        boilerplate = self._page.under(is_boilerplate)
        return [
            i for i in span if self._blocks[i].node not in boilerplate or is_title(i)
        ]

    def _content(self, article_indices: list[int]) -> list[Block]:
        """Drop navigation and template blocks, keeping constant captions between variable blocks."""
        nodes = ((i, self._blocks[i].node) for i in article_indices)
        candidates = [
            i
            for i, node in nodes
            if node.tag in HEADING_TAGS or not self._verdicts[node].is_links
        ]
        variable_indices = [i for i in candidates if not self._is_template[i]]
        blocks, variable_blocks = (
            [self._blocks[i] for i in indices]
            for indices in (candidates, variable_indices)
        )
        # Pages that share their opening and most of their text are versions of the same article.
        if (
            variable_blocks[:1] != blocks[:1]
            and 2 * _count_chars(variable_blocks) < _count_chars(blocks)
            and not _has_h1(variable_blocks)
        ):
            return blocks
        selected = set(variable_indices)
        for i in reversed(article_indices):
            if (
                i + 1 in selected
                and i > variable_indices[0]
                and self._blocks[i].node.tag in _CAPTION_TAGS
            ):
                selected.add(i)
        return [self._blocks[i] for i in sorted(selected)]


def _expand_to_sibling_sections(container: Node) -> Node:
    """Return the parent if the container is one of several sibling sections, else the container."""
    is_section_like = container.tag == "section" or container.css_class
    siblings = container.parent.children if container.parent and is_section_like else []
    signature = container.tag, container.css_class
    has_matching_siblings = (
        sum((node.tag, node.css_class) == signature for node in siblings) > 1
    )
    return container.parent if has_matching_siblings else container
