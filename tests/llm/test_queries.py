"""Tests for the predefined queries on the sample tables."""

import html
import re
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from seasonlake.llm import queries, queries_sql
from seasonlake.llm.__main__ import main
from seasonlake.llm.settings import get_tokenizer_model_path
from tests.compare import assert_matches_sql, collect_multiset
from tests.llm.corpus import collect_by_id

QUERIES_WITH_SQL = [
    name.lower() for name in vars(queries_sql) if name.isupper() and name[0] != "_"
]


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, name):
    result = getattr(queries, name)(spark, folder)
    assert assert_matches_sql(result, getattr(queries_sql, name.upper()), folder)


def test_token_digests_match_sentencepiece(spark, folder):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(model_file=get_tokenizer_model_path())
    docs = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    assert set(collect_multiset(queries.token_digests(spark, folder))) == {
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        for doc_id, ids in zip(
            docs["doc_id"], processor.encode(docs["text"]), strict=True
        )
    }


def test_page_texts_match_article_content(spark, folder):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    actual = dict(queries.page_texts(spark, folder).select("page_id", "text").collect())
    assert actual == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }


def test_toxicity_on_held_out_documents(spark, test_data):
    scores = collect_by_id(queries.toxicity_scores(spark, str(test_data / "sf0.1")))
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = pq.read_table(test_data / "sf0.1/labels.parquet").to_pandas()
    labels = labels[[scores[doc_id].held_out for doc_id in labels.doc_id]]
    flagged_rate = (
        labels.doc_id.map(lambda doc_id: scores[doc_id].predicted)
        .groupby(labels.toxic)
        .mean()
    )
    assert flagged_rate[1] > 0.9 and flagged_rate[0] < 0.01


def test_language_model_outperforms_unigram_on_held_out_documents(spark, folder):
    scores = queries.language_model_scores(spark, folder).where("held_out")
    model_score, unigram_score = scores.groupBy().sum("score", "base_score").first()
    assert unigram_score < model_score < 0


def test_cli_writes_query_result(spark, folder, tmp_path):
    main(["license_summary", "--data", folder, "--output", str(tmp_path / "licenses")])
    labels = pq.read_table(tmp_path / "licenses")["labels"].to_pylist()
    assert len(labels) == pq.read_metadata(f"{folder}/documents.parquet").num_rows
    assert {"", "apache-2", "cc-by-nc", "gpl-3", "mit"} <= set(labels)


def test_quality_verdicts_agree_with_unseen_labels(spark, test_data):
    verdicts = queries.quality_verdicts(spark, str(test_data / "sf0.1")).toPandas()
    labeled = verdicts.merge(
        pq.read_table(test_data / "sf0.1/labels.parquet").to_pandas()
    )
    pass_rate = labeled[~labeled.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.02
