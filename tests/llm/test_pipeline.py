"""Per-stage and end-to-end tests for the corpus pipeline, plus parity tests for jobs with a SQL equivalent."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from counterweight.llm import jobs, jobs_sql
from counterweight.llm.__main__ import main
from counterweight.llm.bpe import BytePairCodec
from counterweight.llm.vocabulary import Vocabulary
from counterweight.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, mutate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_pandas, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.nearest_embeddings, jobs_sql.NEAREST_EMBEDDINGS),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["nearest_embeddings", "near_duplicate_groups"],
)
def test_job_matches_reference_sql(spark, data, job, statement):
    assert_same_rows(job(spark, data).toArrow(), run_sql(data, statement))


def test_each_stage_drops_expected_rows(spark, small_data):
    labelled = (
        read_pandas(small_data, "documents")
        .merge(read_pandas(small_data, "labels"))
        .sort_values("doc_id")
    )
    # Reversing the word order keeps a document high quality while avoiding passage overlap with any other text.
    high_quality_texts = labelled.query("quality == 1 and n_chars > 1500")["text"]
    a, b, c, d, e = (" ".join(text.split()[150::-1]) for text in high_quality_texts[:5])
    benchmark_text = read_pandas(small_data, "benchmark")["text"][0]
    rows = [
        (1, a),
        (1, a),
        (2, "WIN!! WIN!! " * 99),
        (3, mutate_text(a, 0, 1)),
        (4, f"{b}\n{a[:300]}"),
        (5, a[100:400]),
    ]
    rows += [(6, f"{c} {benchmark_text} {d}"), (7, None), (8, ""), (None, e)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, small_data))
        assert docs_df.dtypes == input_df.dtypes
        retained_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in docs_df.collect())
        )
    assert retained_ids_by_stage == [
        [0, 1, 1, 3, 4, 5, 6, 7, 8],
        [0, 1, 4, 5, 6, 7, 8],
        [0, 1, 4, 6, 7, 8],
        [0, 1, 4, 7, 8],
    ]
    expected = {
        1: (a, len(a)),
        4: (b + "\n", len(b) + 1),
        7: (None, None),
        8: ("", 0),
        None: (e, len(e)),
    }
    assert {
        row.doc_id: (row.text, row.n_chars)
        for row in docs_df.where("kept = 'mine'").collect()
    } == expected
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, small_data)
    decoded_df = encoded_df.select(
        "doc_id", BytePairCodec(Vocabulary.load()).decode("token_ids")
    )
    assert dict(decoded_df.collect()) == {
        doc_id: text or "" for doc_id, (text, _) in expected.items()
    }


def test_all_stages_handle_empty_input(spark, small_data):
    assert [
        stage(spark, create_documents_df(spark, []), small_data).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5


def test_pipeline_deduplicates_and_retains_most_documents(spark, small_data):
    tokens = (
        corpus_pipeline.run(spark, small_data)
        .toPandas()
        .merge(read_pandas(small_data, "documents"))
    )
    assert (
        tokens["text"].is_unique
        and 0.6 < len(tokens) / len(read_pandas(small_data, "documents")) < 0.9
    )
    assert tokens["n_tokens"].tolist() == tokens["token_ids"].map(len).tolist()


def test_job_runs_from_cli(spark, small_data, out):
    main(["page_articles", small_data, "--output", out.root])
    assert out.read_table("page_articles").count() == len(
        read_pandas(small_data, "pages")
    )
