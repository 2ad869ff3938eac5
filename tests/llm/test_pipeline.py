from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from payladder.llm.corpus import run_checkpointed_steps, write_checkpoint
from tests.llm.texts import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_prose,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n % 10 > 0), 0) for n in range(100)]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    passage = generate_prose(7000, 60)
    # Every tenth document is deliberately garbled.
    texts = {
        n: generate_prose(n, 120).replace(" ", " " if n % 10 else "%%% ")
        for n in range(200)
    }
    texts |= {
        301: generate_prose(301, 3000),
        302: generate_prose(301, 3000),
        303: replace_words(generate_prose(301, 3000), 0),
    }
    texts |= {
        n: f"{generate_prose(n, 90)} {passage} {generate_prose(n + 50, 90)}"
        for n in (401, 402)
    }
    rows = [
        (n, text, None, f"s{len(text or '') % 2}", None)
        for n, text in [*texts.items(), *make_edge_case_rows()]
    ]
    docs = documents(spark, rows, SCHEMA)
    stage_outputs = []
    columns = docs.columns

    for name, stage in corpus_pipeline.STAGES:
        docs = write_checkpoint(stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
        assert docs.columns == columns or name == "best_fit_packing"

    filtered, deduplicated, cleaned, mixed, pieces = stage_outputs
    assert {row.doc_id for row in filtered} & set(texts) == {n for n in texts if n % 10}
    assert {row.doc_id for row in deduplicated} & set(texts) == {
        n for n in texts if n % 10
    } - {302, 303}
    changed = {
        row.doc_id: row.text
        for row in cleaned
        if row.text != texts.get(row.doc_id, row.text)
    }
    assert changed == {402: f"{generate_prose(402, 90)} {generate_prose(452, 90)}"}
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert set(mixed) <= set(cleaned)
    assert max(Counter(mixed).values()) == 2
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


EDGE_CASE_IDS = [doc_id for doc_id, _ in make_edge_case_rows()]
IDS_WITH_WORDS = [doc_id for doc_id, text in make_edge_case_rows() if split_words(text)]


@pytest.mark.parametrize(
    ("name", "at_least", "at_most"),
    [
        ("quality_classifier", IDS_WITH_WORDS, IDS_WITH_WORDS),
        ("simhash_near_dedup", *[[9001, 9004, 9005, 9006, 9007, 9007, -(2**63)]] * 2),
        (
            "substring_dedup",
            *[[9001, 9002, 9003, 9004, 9005, 9006, 9006, 9007, 9007, None, -(2**63)]]
            * 2,
        ),
        ("source_mixing", IDS_WITH_WORDS, IDS_WITH_WORDS * 2),
        ("best_fit_packing", EDGE_CASE_IDS, EDGE_CASE_IDS + [9004, 9005] * 100),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, folder, name, at_least, at_most):
    docs = documents(
        spark, [(*row, None, None, None) for row in make_edge_case_rows()], SCHEMA
    )

    id_counts = Counter(
        row.doc_id
        for row in dict(corpus_pipeline.STAGES)[name](spark, docs, folder).collect()
    )

    assert Counter(at_least) <= id_counts <= Counter(at_most)


def test_checkpointed_steps_keep_only_input_and_final_output_on_disk(spark):
    checkpoints = []

    def double_ids(df):
        checkpoints.extend([df, write_checkpoint(df.selectExpr("2 * id AS id"))])
        return checkpoints[-1]

    result = run_checkpointed_steps(
        write_checkpoint(spark.range(3)), [double_ids, double_ids]
    )

    assert sorted(row.id for row in result.collect()) == [0, 4, 8]
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in checkpoints] == [
        True,
        False,
        False,
        False,
    ]


def test_pipeline_handles_empty_table(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")

    assert corpus_pipeline.run(spark, folder).collect() == []
