"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    replace_random_words,
    generate_text,
)

BENCHMARK_ITEM = generate_text(30, "item")
TOXIC_DOC_IDS = set(range(0, 200, 4))
TEXTS = {
    n: replace_random_words(
        generate_text(100, n), 3 * (n in TOXIC_DOC_IDS), n, TOXIC_WORDS
    )
    for n in range(200)
} | {
    200: generate_text(100, 1),
    201: replace_random_words(generate_text(100, 2), 1, 1),
    202: f"{generate_text(50, 202)} {BENCHMARK_ITEM}",
    203: f"{generate_text(50, 203)} nobody@example.com",
}


@pytest.fixture(scope="module")
def corpus(table, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": table(
            DOCUMENTS_SCHEMA,
            [(n, text, "en", f"s{n % 3}", len(text)) for n, text in TEXTS.items()],
        ),
        "labels": table(
            "doc_id long, toxic int", [(n, int(n in TOXIC_DOC_IDS)) for n in range(160)]
        ),
        "benchmark": table("item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_applies_each_stage_and_resumes_interrupted_run(
    spark, corpus, tiny_snapshot, tmp_path, monkeypatch
):
    work_dir = tmp_path / "work"
    (work_dir / "mixing" / "attempt-0").mkdir(parents=True)
    mixed = corpus_pipeline.run(spark, corpus, str(work_dir)).collect()

    stage_outputs = [
        spark.read.parquet(str(work_dir / name / "attempt-0"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    remaining_ids = [
        TEXTS.keys(),
        *({row.doc_id for row in df.collect()} for df in stage_outputs),
    ]
    assert [
        before - after for before, after in zip(remaining_ids, remaining_ids[1:])
    ] == [TOXIC_DOC_IDS, {200, 201}, {202}, set()]
    assert all(
        df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        for df in stage_outputs
    )
    changed = [
        (row.text, row.n_chars)
        for row in stage_outputs[-1].collect()
        if row.text != TEXTS[row.doc_id]
    ]
    assert changed == [
        (f"{generate_text(50, 203)} [EMAIL]", len(generate_text(50, 203)) + 8)
    ]
    assert {row[:5] for row in mixed} <= set(stage_outputs[-1].collect()) and max(
        row.copy_no for row in mixed
    ) > 0

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    corpus_pipeline.main([corpus, str(tmp_path / "output"), "--work", str(work_dir)])
    assert Counter(spark.read.parquet(str(tmp_path / "output")).collect()) == Counter(
        mixed
    )
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, tiny_snapshot, str(work_dir))


def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus, odd_documents, no_documents, monkeypatch
):
    model = corpus_pipeline.toxicity_model(spark, corpus)
    monkeypatch.setattr(corpus_pipeline, "toxicity_model", lambda *_: model)
    *filtered_dfs, mixed_df = (
        stage(spark, odd_documents, corpus) for _, stage in corpus_pipeline.STAGES
    )
    assert [len(df.collect()) for df in filtered_dfs] == [
        9,
        8,
        9,
        9,
    ] and mixed_df.collect()
    assert all(df.dtypes == odd_documents.dtypes for df in filtered_dfs)
    assert all(
        stage(spark, no_documents, corpus).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
    assert corpus_pipeline.mask_personal_data(
        spark, no_documents.select("text"), corpus
    ).columns == ["text"]
