"""Test the corpus pipeline stages on synthetic documents with known expected outcomes."""

from pyspark import TaskContext

import corpus_pipeline
from pixelfold.runtime import materialise
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, sequence_lengths

CLEAN_DOCS = [
    (200 + i, generate_text(f"clean{i}", 150, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 4)
]
DIGITS, BABEL, COPY, NEAR_COPY = range(300, 304)


def make_seeded_rows():
    return [
        *(
            (doc_id, f"Accept all cookies\n{text}", lang)
            for doc_id, text, lang in CLEAN_DOCS
        ),
        (DIGITS, " ".join(map(str, range(80)))),
        (BABEL, " ".join(generate_text("babel", 40, lang) for lang in SYLLABLES), None),
        (COPY, *CLEAN_DOCS[0][1:]),
        (NEAR_COPY, CLEAN_DOCS[1][1] + " gepfung", "de"),
    ]


def die_on_first_attempt(batches):
    for batch in batches:
        yield batch
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            raise OSError("this executor is made to fail")


def test_each_stage_processes_previous_output_despite_task_failures(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + make_seeded_rows())
    )
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        renamed_df = docs.toDF(*(f"c{i}" for i in range(len(input_dtypes))))
        docs = materialise(
            stage(
                spark,
                renamed_df.mapInArrow(die_on_first_attempt, renamed_df.schema).toDF(
                    *docs.columns
                ),
                "",
            )
        )
        stage_outputs.append(docs.collect())

    ids_by_stage = [[row.doc_id for row in rows] for rows in stage_outputs]
    expected_ids = {
        None,
        -(2**63),
        2**63 - 1,
        100,
        101,
        102,
        *(row[0] for row in CLEAN_DOCS),
    }
    assert [set(ids) - expected_ids for ids in ids_by_stage] == [
        {DIGITS, BABEL, COPY, NEAR_COPY},
        {COPY, NEAR_COPY},
        set(),
        set(),
    ]
    assert len(ids_by_stage[2]) == len(expected_ids) == len(set(ids_by_stage[3]))
    assert {row[:5] for row in stage_outputs[2]} >= {
        (*row, "site", len(row[1])) for row in CLEAN_DOCS
    }
    chunks = {
        (chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, chunk.ids)
        for chunk in stage_outputs[3]
    }
    assert chunks == set(expected_pieces(stage_outputs[2], 2048))
    sequence_lengths(stage_outputs[3], 2048)


def test_runs_end_to_end_from_input_directory(spark, tmp_path):
    documents(spark, make_seeded_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == [row[0] for row in CLEAN_DOCS]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
