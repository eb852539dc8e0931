"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import get_physical_plan

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
DOCUMENTS_WITH_LANGUAGE_SCHEMA = _DOCUMENTS.append(pa.field("lang", pa.string()))

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row key size site origin copies words word lines hashes score digest ids label count "
    "component_id n_links shingles host _salt term item value frames ends form n group vector "
    "version distance n_words kept"
).split()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    return table(spark, rows, _DOCUMENTS)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit("extra") for name in [*names, "a.b"]})


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def prose(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def assert_built_in_only(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
