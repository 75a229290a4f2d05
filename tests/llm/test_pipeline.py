"""Pipeline tests on a synthetic corpus with low-quality, toxic, duplicate and benchmark-contaminated documents."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tallyfit.sources.scratch import materialize_scratch_table
from tallyfit.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    insert_toxic_words,
    generate_text,
    with_extra_columns,
)
from tests.llm.test_odd_rows import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.support import (
    UNSCALABLE_OPERATORS,
    assert_rows,
    get_executed_operators,
    collect_rows,
    table,
)
from tests.test_lost_tasks import fail_first_task_attempts

BENCHMARK_ITEM = generate_text(25, "item")
CLEAN_TEXTS = [generate_text(120, seed) for seed in range(300)]
REJECTED_TEXTS_BY_STAGE = {
    "quality_rules": [
        None,
        "too short",
        "spam " * 200,
        generate_text(120, "junk").replace(" ", " | "),
    ],
    "toxicity": [
        insert_toxic_words(generate_text(120, f"toxic {seed}"), seed)
        for seed in range(80)
    ],
    "near_duplicates": [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[1]} and more",
        CLEAN_TEXTS[2].partition(" ")[2],
    ],
    "decontamination": [
        f"{generate_text(99, 'a')} {BENCHMARK_ITEM}",
        f"{generate_text(99, 'b')} {BENCHMARK_ITEM.replace(' ', ' so ', 2)}",
    ],
}
TEXTS = [
    *((None, text) for text in CLEAN_TEXTS),
    *(
        (stage, text)
        for stage, texts in REJECTED_TEXTS_BY_STAGE.items()
        for text in texts
    ),
]


def collect_doc_ids(docs):
    return {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = [(i, text, "en", f"src{i % 7}") for i, (_, text) in enumerate(TEXTS)]
    labels = [
        (i, int(stage == "toxicity")) for i, (stage, _) in enumerate(TEXTS) if i % 4
    ]
    table(spark, DOCUMENT_SCHEMA, *docs).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id bigint, toxic int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents_despite_task_failures(spark, corpus):
    stage_inputs = [read_table(spark, corpus, "documents").coalesce(2)]
    for stage_name in REJECTED_TEXTS_BY_STAGE:
        stage_inputs.append(
            stage_inputs[-1].filter(
                ~F.col("doc_id").isin(
                    [i for i, row in enumerate(TEXTS) if row[0] == stage_name]
                )
            )
        )

    def run_stage(stage, docs):
        return materialize_scratch_table(
            stage(spark, fail_first_task_attempts(docs), corpus)
        )

    with ThreadPoolExecutor() as pool:
        pipeline_future = pool.submit(run, spark, corpus)
        *filtered_dfs, mixture = pool.map(
            run_stage, dict(STAGES).values(), stage_inputs
        )
    for actual, expected in zip(filtered_dfs, stage_inputs[1:], strict=True):
        assert actual.dtypes == expected.dtypes
        assert_rows(actual, collect_rows(expected))
    assert_rows(pipeline_future.result(), collect_rows(mixture))
    assert collect_doc_ids(mixture) < set(range(len(CLEAN_TEXTS)))
    assert mixture.count() == pytest.approx(0.8 * len(CLEAN_TEXTS), abs=7)
    assert not get_executed_operators(spark) & UNSCALABLE_OPERATORS


def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_input(
    spark, corpus
):
    docs = with_extra_columns(
        table(spark, DOCUMENT_SCHEMA, *EDGE_CASE_ROWS), CONFLICTING_COLUMNS
    )

    def run_stage(stage):
        assert (
            materialize_scratch_table(
                stage(spark, table(spark, DOCUMENT_SCHEMA), corpus)
            ).count()
            == 0
        )
        return materialize_scratch_table(stage(spark, docs, corpus))

    with ThreadPoolExecutor() as pool:
        *filtered_dfs, mixture = pool.map(run_stage, dict(STAGES).values())
    assert [df.count() for df in filtered_dfs] == [5, 10, 6, 10]
    assert all(
        df.dtypes == docs.dtypes and set(collect_rows(df)) <= set(collect_rows(docs))
        for df in filtered_dfs
    )
    assert mixture.count() == mixture.filter("n_tokens > 0 AND epoch < 2").count() > 0
