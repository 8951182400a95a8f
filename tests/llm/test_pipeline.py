"""End-to-end tests for the pipeline stages, plus empty-input tests for every query."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    changed,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, rows_broadcast, values
from wanderscore.llm import queries
from wanderscore.llm.token_shards import read_token_shards
from wanderscore.sources.scratch import materialize

QUERIES = (
    queries.near_duplicate_groups,
    queries.token_shard_index,
    queries.quality_rule_verdicts,
    queries.url_verdicts,
    queries.source_mix,
    queries.repeated_passage_removal,
    queries.page_main_texts,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.tokenizer_agreement,
    corpus_pipeline.run,
)


def write_tables(
    spark, data_dir: str, docs: list, labels: list, benchmark_items: list
) -> None:
    tables = {
        "documents": documents(spark, docs),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", benchmark_items),
        "pages": make_df(spark, "page_id long, url string, html string", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, source, target, monkeypatch):
    benchmark_text = generate_text(1000, 30)
    long_text = generate_text(1, 3000)
    clean = [
        (n, generate_text(n, 60 + n), "en", ["books", "web"][n % 2])
        for n in range(2, 60)
    ]
    low_quality = [(n, generate_text(n, n - 40).upper()) for n in range(100, 130)]
    duplicates = [(200, long_text), (201, long_text), (202, changed(long_text, 7))]
    contaminated = [
        (300, f"{generate_text(300, 60)} {changed(benchmark_text, 10, 20)}")
    ]
    labels = [(row[0], 1) for row in clean[:40]] + [
        (row[0], 0) for row in low_quality[:20]
    ]
    write_tables(
        spark,
        source,
        clean + low_quality + duplicates + contaminated + make_edge_case_rows(),
        labels,
        [(1, benchmark_text)],
    )

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, *args):
            stage_inputs.append(materialize(docs))
            return stage(spark, docs, *args)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    index_df = corpus_pipeline.run(spark, source, target)

    for docs in stage_inputs:
        assert_columns_preserved(docs, stage_inputs[0])
    raw, filtered, deduplicated, decontaminated, mixed = (
        Counter(values(docs, "doc_id")) for docs in stage_inputs
    )
    non_prose_ids = {None, 9001, 9002, 9003, 9004}
    assert set(raw - filtered) - non_prose_ids == {row[0] for row in low_quality}
    assert set(filtered - deduplicated) - non_prose_ids == {201, 202, 9007}
    assert set(deduplicated - decontaminated) == {300}
    assert set(mixed) <= set(decontaminated)
    assert {mixed[row[0]] for row in clean if row[3] == "books"} == {3}
    assert Counter(values(index_df, "doc_id")) == mixed
    assert read_token_shards(spark, target).count() == mixed.total()
    assert list(Path(target, "shards").glob("*.ids"))


@pytest.mark.parametrize("label", [0, 1])
def test_stages_handle_null_and_blank_text(spark, source, label):
    blank_rows = [(1, None), (2, ""), (3, " \n"), (None, None)]
    text_rows = [(n, generate_text(n, 60)) for n in range(10, 20)]
    labels = [(n, label) for n in range(1, 20)]
    write_tables(spark, source, blank_rows + text_rows, labels, [(1, ""), (2, None)])
    docs = queries.read_corpus_table(spark, source, "documents")
    ids = list(range(10, 20))

    def get_output_ids(stage) -> list:
        return values(stage(spark, docs, source), "doc_id")

    assert (
        get_output_ids(corpus_pipeline.filter_quality) == [None, 1, 2, 3, *ids] * label
    )
    if label:
        assert get_output_ids(corpus_pipeline.deduplicate) == [1, *ids]
        assert get_output_ids(corpus_pipeline.decontaminate) == [None, 1, 2, 3, *ids]
        assert get_output_ids(corpus_pipeline.mix) == ids
        eos_only_df = corpus_pipeline.tokenize(spark, docs, source).where(
            "n_tokens = 1"
        )
        assert values(eos_only_df, "doc_id") == [None, 1, 2]


def test_queries_return_no_rows_for_empty_tables(spark, source):
    write_tables(spark, source, [], [], [])
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda query: query(spark, source).collect(), QUERIES))
    assert results == [[]] * len(QUERIES)


def test_deduplication_broadcasts_do_not_exceed_corpus_row_count(spark, source):
    text = generate_text(1, 3000)
    distinct_rows = [(1, text), *((n, generate_text(n, 20)) for n in range(2, 500))]
    docs = documents(spark, [*distinct_rows, (500, text), (501, changed(text, 7))])
    with rows_broadcast(spark) as broadcast_sizes:
        retained_ids = values(
            corpus_pipeline.deduplicate(spark, docs, source), "doc_id"
        )
    assert retained_ids == list(range(1, 500))
    assert 0 < max(broadcast_sizes) <= docs.count()
