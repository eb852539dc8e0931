"""Remove boilerplate lines that repeat across many pages of a site.

Boilerplate is detected per site: a footer on every tenth page of one host is removed there, but
kept in a single article on another host that quotes it. Only line hashes are shuffled, and counts
are pre-aggregated before the shuffle, so neither large sites nor very common lines cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from seasonlake.functions.skew import SkewAwareLookup
from seasonlake.llm.columns import WHITE_SPACE, bind_once
from seasonlake.llm.tasks import workspace
from seasonlake.storage.scratch import materialize

MAX_RATIO = 0.01
MIN_PAGES = 5


def _line_hash(line: Column) -> Column:
    """Hash a line after trimming surrounding whitespace. Return null for a blank line."""
    return bind_once(
        btrim(line, lit(WHITE_SPACE)),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _null_safe_site_key(site: Column | str) -> Column:
    """Wrap the site in a struct to make it a null-safe join key."""
    return struct((col(site) if isinstance(site, str) else site).alias("name")).alias(
        "site"
    )


def find_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines on more than ``max_ratio`` of a site's pages and on at least ``min_pages`` pages.

    ``site`` is a column or an expression such as ``extract_host(col("url"))``. Returns ``site`` (a
    struct with a ``name`` field), ``line_hash``, ``pages`` and ``site_pages``. For sites with fewer
    than ``min_pages / max_ratio`` pages (500 by default), ``min_pages`` is the effective threshold.

    Pages are deduplicated by text within each site, so copied articles and duplicate rows do not
    turn their lines into boilerplate. A line counts once per page. Null texts are ignored, and
    documents with a null site are grouped as one site.
    """
    text = col("text")
    hashes = array_distinct(array_compact(transform(split(text, "\n"), _line_hash)))
    pages = (
        docs.filter(text.isNotNull())
        .select(
            _null_safe_site_key(site),
            xxhash64(text).alias("page"),
            hashes.alias("hashes"),
        )
        .distinct()
    )
    # Append a null sentinel hash to each page; its count is the site's total page count.
    hashes_with_sentinel = array_append("hashes", lit(None).cast("long"))
    with workspace(docs.sparkSession) as scratch:
        counts = scratch.materialize(
            pages.select("site", explode(hashes_with_sentinel).alias("line_hash"))
            .groupBy("site", "line_hash")
            .agg(count("*").alias("pages"))
            .filter(col("pages") >= min_pages)
        )
        is_total = col("line_hash").isNull()
        site_totals = counts.filter(is_total).select(
            "site", col("pages").alias("site_pages")
        )
        line_counts = SkewAwareLookup(site_totals, ["site"]).join(
            counts.filter(~is_total), spread_by=["line_hash"]
        )
        return materialize(
            line_counts.filter(col("pages") / col("site_pages") > max_ratio)
        )


def drop_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove each site's boilerplate (see :func:`find_boilerplate_lines`) from ``text``.

    Adds ``n_lines`` (before removal) and ``n_dropped_lines``, overwriting existing columns with
    those names. All other lines, including blank ones, are unchanged. A text containing only
    boilerplate becomes empty, and a null text stays null with zero lines. All rows are kept,
    including duplicates, and empty input yields an empty result. Texts may be of any length, and
    other columns pass through regardless of their names.
    """
    boilerplate = find_boilerplate_lines(docs, site, max_ratio, min_pages)
    # A site has at most (average lines per page) / max_ratio boilerplate lines.
    # Bucket their hashes so that a lookup does not scan them all.
    n_buckets = ceil(sqrt(size("hashes")))
    buckets = transform(
        sequence(lit(0), n_buckets - 1),
        lambda bucket_id: F.filter(
            "hashes", lambda line_hash: pmod(line_hash, n_buckets) == bucket_id
        ),
    )
    site_buckets = (
        boilerplate.groupBy("site")
        .agg(collect_list("line_hash").alias("hashes"))
        .select("site", buckets.alias("buckets"))
    )

    def is_boilerplate(line_hash: Column) -> Column:
        bucket = get("buckets", pmod(line_hash, size("buckets")).cast("int"))
        return coalesce(array_contains(bucket, line_hash), lit(False))

    keyed_docs = docs.select(struct("*").alias("row"), _null_safe_site_key(site))
    split_docs = (
        SkewAwareLookup(site_buckets, ["site"], size=boilerplate.count())
        .join(keyed_docs, "left", spread_by=["row.doc_id", "row.text"])
        .withColumn("lines", split("row.text", "\n"))
        .withColumn(
            "kept",
            F.filter(
                "lines", lambda line: ~bind_once(_line_hash(line), is_boilerplate)
            ),
        )
    )
    n_lines, n_kept = (coalesce(array_size(name), lit(0)) for name in ("lines", "kept"))
    output_row = (
        col("row")
        .withField("text", array_join("kept", "\n"))
        .withField("n_lines", n_lines.cast("long"))
        .withField("n_dropped_lines", (n_lines - n_kept).cast("long"))
    )
    return split_docs.select(output_row.alias("row")).select("row.*")
