import random

import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from seasonlake.llm.settings import get_tokenizer_model_path
from tests.llm.corpus import (
    documents,
    tokenize_lowercase,
    prose,
    table,
    with_clashing_columns,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, make_labeled_examples

FOOTER = "Follow us everywhere"


def write_data_folder(spark, data_dir, rows, labels) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    extra_columns = dict.fromkeys(["epoch", "n_lines", "original"], lit("extra"))
    with_clashing_columns(docs).withColumns(extra_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    examples = make_labeled_examples(21, 240)
    article = prose(random.Random(22), 300)
    rows = [(n, f"{text}\n{FOOTER}", "abc"[n % 5 % 3]) for n, text, _ in examples]
    rows += [(300, article, None), (300, article, None), (301, f"{article} more", "a")]
    rows += [(302, None, "a"), (303, "", None), (None, "no id", "a")]
    rows += [(304, prose(random.Random(23), 150_000), "long")]
    data_dir = write_data_folder(
        spark, tmp_path, rows, [(n, int(is_toxic)) for n, _, is_toxic in examples]
    )
    stage_inputs = []

    def with_input_capture(stage):
        def run(spark, docs, sf_dir):
            stage_inputs.append(docs.toArrow())
            return stage(spark, docs, sf_dir)

        return run

    stages = [
        (name, with_input_capture(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized_rows = corpus_pipeline.run(spark, data_dir).collect()
    _, filtered_pdf, no_boilerplate_pdf, deduplicated_pdf, mixed_pdf = (
        docs.to_pandas() for docs in stage_inputs
    )

    for docs in stage_inputs:
        assert docs.schema == stage_inputs[0].schema and set(
            docs["epoch"].to_pylist()
        ) == {"extra"}
        assert docs["n_chars"].to_pylist() == pc.utf8_length(docs["text"]).to_pylist()
    non_toxic_ids = {n for n, _, is_toxic in examples if not is_toxic}
    assert set(filtered_pdf.doc_id.dropna()) == non_toxic_ids | {
        300,
        301,
        302,
        303,
        304,
    }
    assert (
        len(no_boilerplate_pdf) == len(filtered_pdf)
        and not no_boilerplate_pdf.text.str.contains(FOOTER).any()
    )
    assert sorted(deduplicated_pdf.doc_id.dropna()) == sorted(
        non_toxic_ids | {300, 302, 303, 304}
    )
    word_counts = [
        sum(len(tokenize_lowercase(text)) for text in docs.text)
        for docs in (deduplicated_pdf, mixed_pdf)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    reference_tokenizer = SentencePieceProcessor(model_file=get_tokenizer_model_path())
    assert sorted((row.decoded, row.ids) for row in tokenized_rows) == sorted(
        (text, reference_tokenizer.encode(text)) for text in mixed_pdf.text
    )


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).count()
        == 0
    )
