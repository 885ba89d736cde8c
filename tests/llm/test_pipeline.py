"""End-to-end corpus pipeline tests. The documents and the toxic term are synthetic."""

from pathlib import Path

import pytest

import corpus_pipeline
from pairstats.workspace import store
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_docs_df,
    replace_random_words,
    random_text,
)
from tests.llm.test_packing import count_sequences, expected_pieces, tokenizer_path
from tests.support.frames import assert_same_rows, rows

BENCHMARK_ITEM = random_text("item", 20)
CLEAN_DOCS = [(100 + i, random_text(100 + i, 100)) for i in range(40)]
CLEAN_DOCS.append((150, f"{random_text('barely hit', 500)} {BENCHMARK_ITEM}"))
TOXIC_DOCS = [(200 + i, f"{random_text(200 + i, 30)} zork") for i in range(30)]
COPY = (300, CLEAN_DOCS[0][1].replace(" ", "\n"))
NEAR_COPY = (301, replace_random_words(CLEAN_DOCS[1][1], 1, 1))
CONTAMINATED_DOC = (302, f"{random_text('leak', 30)} {BENCHMARK_ITEM}")
ROWS = [*EDGE_CASE_ROWS, *CLEAN_DOCS, *TOXIC_DOCS, COPY, NEAR_COPY, CONTAMINATED_DOC]
DROPPED_BY_STAGE = {
    "toxicity": TOXIC_DOCS,
    "exact_dedup": [
        COPY,
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[6],
        EDGE_CASE_ROWS[9],
        EDGE_CASE_ROWS[12],
    ],
    "near_dedup": [NEAR_COPY, EDGE_CASE_ROWS[2], EDGE_CASE_ROWS[4]],
    "decontamination": [CONTAMINATED_DOC],
}


def write_tables(spark, output_dir, docs):
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[:-3]]
    tables = {
        "documents": make_docs_df(spark, docs),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs_df = make_docs_df(spark, ROWS)
    remaining = list(ROWS)
    columns, (*filter_stages, (_, pack_stage)) = docs_df.columns, corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(DROPPED_BY_STAGE)
    for name, stage in filter_stages:
        docs_df = store(stage(spark, docs_df, data_dir))
        for row in DROPPED_BY_STAGE[name]:
            remaining.remove(row)
        assert docs_df.columns == columns
        extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
        assert_same_rows(
            rows(docs_df), [(*row, None, *extra_values) for row in remaining]
        )

    packed = rows(pack_stage(spark, docs_df, data_dir))
    assert_same_rows(
        [row[:5] for row in packed], expected_pieces(remaining, tokenizer_path())
    )
    count_sequences([(*row[5:7], row[3]) for row in packed], 2048)


def test_empty_input_leaves_single_empty_table(spark, tmp_path):
    empty_dir = write_tables(spark, tmp_path, [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("table-*"))
    assert rows(corpus_pipeline.run(spark, empty_dir)) == []
    assert len(set(checkpoint_dir.glob("table-*")) - tables_before) == 1


def test_full_run_packs_rows_that_pass_all_filters(spark, data_dir, any_size):
    remaining = list(ROWS)
    for row in (row for dropped in DROPPED_BY_STAGE.values() for row in dropped):
        remaining.remove(row)
    packed = rows(corpus_pipeline.run(spark, data_dir))
    assert_same_rows(
        [row[:5] for row in packed], expected_pieces(remaining, tokenizer_path())
    )
