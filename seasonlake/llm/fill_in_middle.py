"""Generate fill-in-the-middle examples (Bavarian et al., 2022) from seekable compressed texts.

:func:`store` compresses a corpus into frames once. :func:`transform` then generates examples for
any seed by decompressing at most two frames per text and reordering the rest unchanged.
:func:`compute_digests` and :func:`texts` read the examples and restore the original text from the
output and form alone. No step shuffles, and split points depend only on the seed, document id and
text length, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    contains,
    conv,
    exists,
    least,
    lit,
    sha2,
    substring,
    try_element_at,
    when,
    zeroifnull,
)

from seasonlake.llm import text_frames
from seasonlake.llm.arrays import iter_text_chunks
from seasonlake.llm.columns import or_empty
from seasonlake.llm.tasks import map_batches
from seasonlake.llm.text_frames import FramedText

PLAIN = "plain"
# Output order of the prefix (0), middle (1) and suffix (2) for each form.
SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class InfillingConfig:
    """Settings for the fill-in-the-middle transform.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those start with the suffix.

    The ``sentinels`` mark the start of the prefix, middle and suffix. They must not contain each
    other or overlap, since a split next to one could then create a sentinel match that was not in
    the original text.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self):
        has_overlap = any(
            second.startswith(first[start:])
            for first, second in product(self.sentinels, repeat=2)
            for start in range(1, len(first))
        )
        if has_overlap or any(
            first in second for first, second in permutations(self.sentinels, 2)
        ):
            raise ValueError("sentinels must not contain or overlap each other")


def store(
    docs: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    frame_chars: int = text_frames.FRAME_CHARS,
) -> DataFrame:
    """Compress each document into frames that can be transformed with any seed.

    Returns ``doc_id``, ``has_sentinel``, ``frames`` and ``ends``. A frame holds ``frame_chars``
    code points; this size does not affect the examples. A null text is treated as an empty string,
    and texts are never truncated. Rows are processed independently, so null ids and duplicate rows
    pass through. Other columns are ignored. Empty input produces empty output.
    """
    if frame_chars < 1:
        raise ValueError("frame_chars must be at least 1")
    has_sentinel = exists(
        lit(list(infilling.sentinels)), lambda sentinel: contains("text", sentinel)
    )
    df = docs.select(col("doc_id").cast("long"), or_empty("text"))
    return map_batches(
        df.withColumn("has_sentinel", has_sentinel),
        partial(_encode_batches, frame_chars),
        f"doc_id long, has_sentinel boolean, {text_frames.SCHEMA}",
    )


def transform(
    stored_docs: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Generate one example per row of :func:`store` output, which must use the same sentinels.

    Returns ``doc_id``, the text length ``n`` in code points, ``form``, ``prefix_chars``,
    ``middle_chars``, and the output as ``frames`` and ``ends``. Equal split points leave the middle
    empty. A text that is empty, contains a sentinel, has a null id or is not sampled stays
    ``plain``, with null for both segment lengths. Duplicate rows produce identical examples. Empty
    input produces empty output.
    """
    seeded_hash = sha2(
        concat(lit(f"{infilling.seed}:"), col("doc_id").cast("string")), 256
    )

    def sample_int(index: int, upper_bound: Column | int) -> Column:
        return (
            conv(substring(seeded_hash, 1 + 8 * index, 8), 16, 10).cast("long")
            % upper_bound
        )

    n = zeroifnull(try_element_at("ends", lit(-1)))
    split_points = sample_int(0, n + 1), sample_int(1, n + 1)
    should_split = (
        (n > 0) & ~col("has_sentinel") & (sample_int(2, 100) < infilling.percent)
    )
    form = when(sample_int(3, 100) < infilling.spm_percent, "spm").otherwise("psm")
    plan_df = stored_docs.select(
        "doc_id",
        n.alias("n"),
        when(should_split, form).otherwise(PLAIN).alias("form"),
        when(should_split, least(*split_points)).alias("prefix_chars"),
        when(should_split, F.abs(split_points[0] - split_points[1])).alias(
            "middle_chars"
        ),
        "frames",
        "ends",
    )
    return map_batches(plan_df, partial(_transform_batches, infilling), plan_df.schema)


def compute_digests(
    examples: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace each example's frames with ``output_sha256`` and ``restored_sha256``.

    Frames are hashed one at a time, so a full decompressed text is never held in memory.
    ``restored_sha256`` is the digest of the text restored from the output and form, or null if the
    output does not match that form.
    """
    return _map_framed_texts(
        examples, infilling, FramedText.sha256, ["output_sha256", "restored_sha256"]
    )


def texts(
    examples: DataFrame, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Like :func:`compute_digests`, but returns the decoded ``output`` and ``restored`` strings."""
    return _map_framed_texts(
        examples, infilling, FramedText.text, ["output", "restored"]
    )


def _encode_batches(
    frame_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, limit=_CHUNK_BYTES):
        framed_texts = (
            FramedText.of(text.as_py(), frame_chars) for text in chunk["text"]
        )
        yield text_frames.with_texts(chunk, framed_texts)


def _transform_batches(
    infilling: InfillingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sentinels = [FramedText.of(sentinel) for sentinel in infilling.sentinels]

    def reorder_segments(
        text: FramedText, form: str, prefix_chars: int, middle_chars: int
    ) -> FramedText:
        if form == PLAIN:
            return text
        prefix, rest = text.split(prefix_chars)
        segments = prefix, *rest.split(middle_chars)
        return FramedText.join(
            [
                part
                for index in SEGMENT_ORDERS[form]
                for part in (sentinels[index], segments[index])
            ]
        )

    for batch in batches:
        plan_columns = (
            batch[name].to_pylist() for name in ("form", "prefix_chars", "middle_chars")
        )
        yield text_frames.with_texts(
            batch, map(reorder_segments, text_frames.iter_texts(batch), *plan_columns)
        )


def _restore_original_text(
    output: FramedText, form: str, sentinels: tuple[str, ...]
) -> FramedText | None:
    if form not in SEGMENT_ORDERS:
        return output if form == PLAIN else None
    parts = [output]
    for index in SEGMENT_ORDERS[form]:
        if not (split_parts := parts.pop().partition(sentinels[index])):
            return None
        parts += split_parts
    leading_text, *segments = parts
    return (
        None
        if leading_text
        else FramedText.join(
            [segments[SEGMENT_ORDERS[form].index(i)] for i in range(3)]
        )
    )


def _map_framed_texts(
    examples: DataFrame,
    infilling: InfillingConfig,
    convert: Callable[[FramedText], str],
    output_columns: list[str],
) -> DataFrame:
    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, originals = [], []
            for output, form in zip(
                text_frames.iter_texts(batch), batch["form"], strict=True
            ):
                restored = _restore_original_text(
                    output, form.as_py(), infilling.sentinels
                )
                outputs.append(convert(output))
                originals.append(None if restored is None else convert(restored))
            for name, values in zip(output_columns, (outputs, originals), strict=True):
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    df = examples.drop(*output_columns)
    placeholder_columns = dict.fromkeys(output_columns, lit(None).cast("string"))
    return map_batches(
        df,
        convert_batches,
        df.drop("frames", "ends").withColumns(placeholder_columns).schema,
    )
