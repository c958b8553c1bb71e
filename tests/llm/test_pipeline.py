import pytest

import corpus_pipeline
from spendcast.sources.tables import create_small_table
from tests.llm.corpora import collect_by_id, generate_text, with_clashing_columns

LINES = "\n".join(generate_text(100 + n, 12) for n in range(30))
TEXTS = {
    1: generate_text(1, 200),
    2: generate_text(1, 200) + " and more",
    3: LINES,
    4: LINES,
    5: f"{generate_text(5, 400)}\n{LINES}",
    6: generate_text(6, 80).upper().replace(" ", "!! "),
    7: "too short",
    8: None,
    9: f"{generate_text(9, 50)} {generate_text(77, 15)}",
    10: generate_text(10, 9000),
    None: generate_text(11, 60),
}


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(texts):
        rows = [
            (doc_id, text, None, "made up", text and len(text))
            for doc_id, text in texts
        ]
        docs = create_small_table(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        )
        with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = create_small_table(
            spark, [(0, generate_text(77, 15))], "item_id long, text string"
        )
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_produces_expected_output(spark, write_tables, vocabulary):
    data_dir = write_tables([*TEXTS.items(), (1, TEXTS[1])])
    docs = original_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        prev_docs, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == original_docs.dtypes
        dropped_ids[name] = {row.doc_id for row in prev_docs.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert dropped_ids == {
        "quality_rules": {6, 7, 8},
        "line_dedup": {4},
        "near_duplicates": {2},
        "decontamination": {9},
    }

    retained = collect_by_id(docs)
    assert (
        retained[5].text.startswith(generate_text(5, 400))
        and retained[5].n_chars == len(retained[5].text) < len(TEXTS[5]) - 1000
    )
    encoded = collect_by_id(corpus_pipeline.run(spark, data_dir))
    assert {i: row.token_ids for i, row in encoded.items()} == {
        i: vocabulary.processor.encode(row.text) for i, row in retained.items()
    }
    assert all(row.round_trip for row in encoded.values())


def test_empty_corpus(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([])).collect() == []
