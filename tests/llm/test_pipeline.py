"""End-to-end tests for the corpus pipeline. The credential in this module is fake."""

import corpus_pipeline
from figuremill.llm.queries import read_documents
from figuremill.sources.scratch import materialise
from tests.llm.conftest import write_corpus
from tests.llm.corpus import generate_prose, read_table_rows
from tests.support import assert_same_rows


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    question = generate_prose("question", 30)
    texts = {n: generate_prose(n, 100 + 200 * n) for n in range(8)} | {
        10: None,
        11: "404 ... 500",
        20: generate_prose(1, 300).upper(),
        21: generate_prose(2, 500) + " and one more line",
        30: f"{generate_prose(30, 100)} {question}",
        31: f"{generate_prose(31, 900)} {question}",
        40: f"{generate_prose(40, 60)} api_key = 'k3Yq8ZpL02mN' end",
    }
    rows = [(doc_id, text, "aa", "site") for doc_id, text in texts.items()] + [
        (12, "中文 文本", None, "site")
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [(1, question)])
    docs_df, dropped_ids_by_stage = read_documents(spark, data_dir), [
        {10, 11, 12},
        {20, 21},
        {30},
        set(),
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=False
    ):
        input_df, docs_df = docs_df, materialise(stage(spark, docs_df, data_dir))
        changed_ids = dropped_ids | ({40} if name == "secret_scan" else set())
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.count() == input_df.count() - len(dropped_ids)
        )
        assert {
            row.doc_id for row in input_df.exceptAll(docs_df).collect()
        } == changed_ids

    masked_row = docs_df.filter("doc_id = 40").first()
    assert masked_row.text.endswith(
        "api_key = '<SECRET>' end"
    ) and masked_row.n_chars == len(masked_row.text)
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir),
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir),
    )


def test_pipeline_packs_all_tokens_of_each_output_document(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    token_totals = packed_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(n_tokens == n_packed for _, n_tokens, n_packed in token_totals)
    assert bool(token_totals) == any(row[1] for row in read_table_rows(corpus_dir))
