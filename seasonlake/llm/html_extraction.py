"""Main-text extraction from web pages using per-host wrapper induction.

Pages are parsed once, in the tasks that read them. Each host's distinct layouts, which contain no
text, are aligned in partitions of bounded size (:mod:`seasonlake.llm.slot_trees`). Spark aggregates
statistics for each slot across all pages of the host and joins them back to the pages, where
:mod:`seasonlake.llm.wrappers` uses them to select the main text.
"""

import json
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    from_json,
    get,
    inline,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seasonlake.functions.frames import top_rows_per_group
from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm import wrappers
from seasonlake.llm.arrays import group_batches_by_key, iter_text_chunks
from seasonlake.llm.columns import extract_host, or_empty
from seasonlake.llm.html_tree import Block, Node, Page, parse_page
from seasonlake.llm.slot_trees import SlotTree, extract_layout, signed_hash
from seasonlake.llm.tasks import ArrowData, map_batches, workspace
from seasonlake.storage.scratch import ScratchFolder

PAGES_PER_BATCH = 100
LAYOUTS_PER_PARTITION = 2_000
# Number of a host's most frequent layouts used to seed each of its partitions.
SEED_LAYOUTS = 64
# Batches of very large pages are parsed in chunks of about this size.
_BATCH_BYTES = 32 << 20

_SLOT_KEY = ["site", "slot"]
# ``fillings`` holds per-block metadata, so aggregations never need to read the block text.
_PARSED_SCHEMA = """page_id long, url string, site long, layout string, version long,
    nodes array<struct<tag: string, css_class: string, mark: int, parent: int, place: int>>,
    blocks array<struct<node: int, text: string, link_chars: int>>,
    fillings array<struct<place: int, container: int, container_place: int, text_hash: long,
        chars: int, link_chars: int>>"""


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = PAGES_PER_BATCH,
    part_layouts: int = LAYOUTS_PER_PARTITION,
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` must have ``page_id``, ``url`` and ``html`` columns. The text is the article without
    menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined by blank
    lines. A task processes ``cohort_pages`` pages per batch and about ``part_layouts`` layouts of a
    host at a time; neither setting affects the output.

    The result is backed by a parsed copy of the pages. It is stored in ``scratch`` until the caller
    closes that folder or, by default, in a dedicated folder until the application ends.

    Null or empty HTML yields an empty string. Malformed, very long or deeply nested HTML is parsed
    in full. A page with no host, or the only page of its host, is evaluated in isolation. Ties
    between article containers go to the first. Duplicate rows and null ids pass through, other
    columns are ignored, and empty input yields empty output.
    """
    result_scratch = scratch or ScratchFolder(pages.sparkSession)
    input_pages = pages.select(col("page_id").cast("long"), "url", or_empty("html"))
    host = extract_host(col("url"))
    site = xxhash64(host, when(host.isNull(), xxhash64("page_id", "url", "html")))
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    parse = partial(
        _parse_batches, cohort_pages=cohort_pages, schema=to_arrow_schema(schema)
    )
    parsed = map_batches(input_pages.withColumn("site", site), parse, schema)
    parsed = result_scratch.materialize(
        parsed.withColumn("layout_id", xxhash64("site", "layout"))
    )
    with workspace(pages.sparkSession) as temp_scratch:
        aligned = temp_scratch.materialize(
            _align_layouts(parsed, part_layouts, temp_scratch)
        )
        stats_lookup = _build_layout_lookup(
            result_scratch.materialize(_classify_layouts(parsed, aligned, temp_scratch))
        )
    trees = parsed.select("page_id", "url", "layout_id", "version", "nodes", "blocks")
    trees_with_stats = stats_lookup.join(
        trees, "left", spread_by=["page_id", "url", "version"]
    )
    extract = partial(_extract_batches, cohort_pages=cohort_pages)
    extracted = map_batches(
        trees_with_stats, extract, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _build_layout_lookup(df: DataFrame) -> SkewAwareLookup:
    """Build a layout lookup. Rows hold arrays, so broadcasting depends on ``cells``, not row count."""
    return SkewAwareLookup(
        df.drop("cells"), ["layout_id"], df.agg(F.sum("cells")).first()[0] or 0
    )


def _align_layouts(
    parsed: DataFrame, part_layouts: int, scratch: ScratchFolder
) -> DataFrame:
    """Map the positions in each layout of a host to their ``slots``."""
    page_count = count_distinct("version").alias("pages")
    layouts = scratch.materialize(
        parsed.groupBy("site", "layout_id", "layout").agg(page_count)
    )
    host_stats = layouts.groupBy("site").agg(
        F.sum("pages").alias("host_pages"),
        ceil(count("*") / part_layouts).alias("parts"),
    )
    layouts = (
        SkewAwareLookup(scratch.materialize(host_stats), ["site"])
        .join(layouts, spread_by=["layout_id"])
        .join(_find_rare_names(layouts), "layout_id", "left")
        .withColumn("own_names", when(col("host_pages") > 2, col("own_names")))
    )
    seed_layouts = top_rows_per_group(
        layouts, ["site"], [desc("pages"), "layout"], SEED_LAYOUTS
    )
    columns = ["site", "layout_id", "layout", "own_names"]
    partition_ids = explode(sequence(lit(0), col("parts") - 1))
    partitioned = (
        seed_layouts.select(
            *columns, partition_ids.alias("part"), lit(True).alias("is_seed")
        )
        .union(layouts.select(*columns, pmod("layout_id", "parts"), lit(False)))
        .repartition("site", "part")
        .sortWithinPartitions("site", "part", desc("is_seed"))
    )
    aligned = map_batches(
        partitioned, _align_batches, "site long, layout_id long, slots array<long>"
    )
    return aligned.withColumn("cells", size("slots"))


def _find_rare_names(layouts: DataFrame) -> DataFrame:
    """Find each layout's element names used by at most two pages (so at most two layouts) of its host."""
    names = transform(
        from_json("layout", "array<array<string>>"), lambda entry: entry[1]
    )
    layout_ids = array(F.min("layout_id"), F.max("layout_id")).alias("both")
    return (
        layouts.withColumn("name", explode(array_distinct(names)))
        .groupBy("site", "name")
        .agg(F.sum("pages").alias("pages"), layout_ids)
        .where(col("pages") <= 2)
        .select("name", explode("both").alias("layout_id"))
        .groupBy("layout_id")
        .agg(collect_set("name").alias("own_names"))
    )


def _classify_layouts(
    parsed: DataFrame, aligned: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Collect the slot statistics for each layout's positions into a ``verdicts`` array."""
    slot_blocks = scratch.materialize(_assign_blocks_to_slots(parsed, aligned))
    slot_lookup = SkewAwareLookup(
        scratch.materialize(_classify_slots(slot_blocks, scratch)), _SLOT_KEY
    )
    positions = aligned.select(
        "site", "layout_id", posexplode("slots").alias("place", "slot")
    )
    return (
        slot_lookup.join(positions, spread_by=["layout_id"])
        .groupBy("layout_id")
        .agg(
            collect_list(struct("place", *wrappers.SlotStats._fields)).alias(
                "verdicts"
            ),
            F.sum(1 + size("templates")).alias("cells"),
        )
    )


def _assign_blocks_to_slots(parsed: DataFrame, aligned: DataFrame) -> DataFrame:
    """Deduplicate pages and return one row per block, with its slot and its container's slot."""
    unique_pages = (
        parsed.groupBy("site", "version")
        .agg(F.min(struct("layout", "fillings", "layout_id")).alias("page"))
        .select("site", "version", "page.layout_id", "page.fillings")
    )
    return (
        _build_layout_lookup(aligned.drop("site"))
        .join(unique_pages, spread_by=["version"])
        .select("site", "version", "slots", inline("fillings"))
        .withColumn("slot", get("slots", "place"))
        .withColumn("container_slot", get("slots", "container_place"))
        .withColumn("unlinked", col("chars") - col("link_chars"))
        .drop("slots", "place", "container_place", "link_chars")
    )


def _classify_slots(slot_blocks: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute the :class:`wrappers.SlotStats` fields for each slot that has text or paragraphs."""

    def aggregate_counts(group_cols: list[str], prefix: str) -> DataFrame:
        sums = (F.sum(name).alias(prefix + name) for name in ("chars", "unlinked"))
        return slot_blocks.groupBy(group_cols).agg(
            count_distinct("version").alias(f"{prefix}pages"), *sums
        )

    text_key = [*_SLOT_KEY, "text_hash"]
    repeated_texts = scratch.materialize(
        aggregate_counts(text_key, "text_").where("text_pages > 1")
    )
    slot_totals = scratch.materialize(aggregate_counts(_SLOT_KEY, ""))

    is_template = col("text_pages") >= wrappers.TEMPLATE_RATIO_THRESHOLD * col("pages")
    # Template texts appear on nearly every page, so each slot collects only about one page's worth.
    common_text_stats = (
        SkewAwareLookup(slot_totals, _SLOT_KEY)
        .join(
            repeated_texts.where(col("text_pages") >= wrappers.MIN_TEMPLATE_PAGES),
            spread_by=text_key,
        )
        .groupBy(_SLOT_KEY)
        .agg(
            collect_list(when(is_template, col("text_hash"))).alias("templates"),
            F.sum(when(is_template, col("text_chars"))).alias("template_chars"),
            F.sum("text_unlinked").alias("common"),
        )
    )
    content_scores = (
        SkewAwareLookup(repeated_texts.select(*text_key, "text_pages"), text_key)
        .join(slot_blocks, "left", spread_by=["version"])
        .groupBy("site", "container_slot", "version", "container")
        .agg(
            F.sum(when(isnull("text_pages"), col("unlinked")).otherwise(0)).alias(
                "varying"
            )
        )
        .groupBy("site", "container_slot", "version")
        .agg(F.max("varying").alias("fullest"))
        .groupBy("site", col("container_slot").alias("slot"))
        .agg((F.sum("fullest") / count("*")).alias("content"))
    )
    chars = col("chars")
    non_link_chars = col("unlinked")
    prose_ratio = try_divide(
        non_link_chars - col("common"), chars - col("template_chars")
    )
    return (
        slot_totals.join(common_text_stats, _SLOT_KEY, "left")
        .join(content_scores, _SLOT_KEY, "full")
        .fillna(0)
        .select(
            *_SLOT_KEY,
            "pages",
            "content",
            zeroifnull(prose_ratio).alias("prose"),
            (chars - non_link_chars > wrappers.LINK_DENSITY_THRESHOLD * chars).alias(
                "is_links"
            ),
            coalesce("templates", array()).alias("templates"),
        )
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


def _parse_batches(
    batches: Iterator[pa.RecordBatch], cohort_pages: int, schema: pa.Schema
) -> Iterator[ArrowData]:
    for batch in _split_batches(batches, cohort_pages):
        for chunk in iter_text_chunks([batch], "html", _BATCH_BYTES):
            rows = [row | _parse_page_fields(row["html"]) for row in chunk.to_pylist()]
            yield pa.Table.from_pylist(rows, schema)


def _parse_page_fields(html: str) -> dict:
    page = wrappers.remove_boilerplate_elements(parse_page(html))
    layout, positions = extract_layout(page)
    node_indices = {node: index for index, node in enumerate(page.nodes)}

    def build_block_metadata(node: Node, text: str, link_chars: int) -> tuple:
        container_index = node_indices[node.container()]
        location = (
            positions[node_indices[node]],
            container_index,
            positions[container_index],
        )
        return *location, signed_hash(text), len(text), link_chars

    return dict(
        layout=json.dumps(layout, separators=(",", ":")),
        version=signed_hash("\n".join(block.text for block in page.blocks)),
        nodes=[
            (
                node.tag,
                node.css_class,
                int(node.mark),
                node_indices.get(node.parent),
                position,
            )
            for node, position in zip(page.nodes, positions, strict=True)
        ],
        blocks=[
            (node_indices[node], text, link_chars)
            for node, text, link_chars in page.blocks
        ],
        fillings=[build_block_metadata(*block) for block in page.blocks],
    )


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ArrowData]:
    """Align layouts to slots. Rows must be contiguous by ``site`` and ``part``, with seeds first."""

    def iter_layouts(batch: pa.RecordBatch) -> Iterator[tuple[list, set[str]]]:
        for layout, rare_names in zip(batch["layout"], batch["own_names"], strict=True):
            yield json.loads(layout.as_py()), set(rare_names.as_py() or ())

    for partition in group_batches_by_key(batches, ["site", "part"]):
        seeds, tree = [], None
        for batch in partition:
            seed_count = batch["is_seed"].true_count
            seeds += iter_layouts(batch[:seed_count])
            if len(non_seed_rows := batch[seed_count:]):
                tree = tree or SlotTree(seeds)
                slots = [tree.align(*layout) for layout in iter_layouts(non_seed_rows)]
                yield non_seed_rows.append_column(
                    "slots", pa.array(slots, pa.list_(pa.int64()))
                )


def _extract_batches(
    batches: Iterator[pa.RecordBatch], cohort_pages: int
) -> Iterator[ArrowData]:
    for batch in _split_batches(batches, cohort_pages):
        pages = zip(batch["nodes"], batch["blocks"], batch["verdicts"], strict=True)
        texts = [
            _extract_page_text(*(value.as_py() or [] for value in page))
            for page in pages
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_page_text(
    node_rows: list[dict], block_rows: list[dict], stats_rows: list[dict]
) -> str:
    stats_by_position = {
        row.pop("place"): wrappers.SlotStats(
            **row | {"templates": frozenset(row["templates"])}
        )
        for row in stats_rows
    }
    nodes, stats_by_node = [], {}
    for row in node_rows:
        parent = nodes[row["parent"]] if nodes else None
        nodes.append(Node(row["tag"], parent, row["css_class"], row["mark"]))
        stats_by_node[nodes[-1]] = stats_by_position.get(row["place"])
    blocks = [
        Block(nodes[row["node"]], row["text"], row["link_chars"]) for row in block_rows
    ]
    return wrappers.main_text(Page(nodes, blocks), stats_by_node)
