"""End-to-end tests that each pipeline stage's output is reflected in the packed sequences."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import create_test_df, edge_case_rows, generate_text

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_stages_filter_deduplicate_mix_and_pack(spark, tmp_path):
    clean = [(i, generate_text(i, 120), "abc"[i % 3]) for i in range(60)]
    low_quality = [
        (100, "too short", "a"),
        (101, "again and again " * 40, "a"),
        (None, None, None),
    ]
    exact_duplicates = [(200, clean[0][1].replace(" ", "\n"), "a"), clean[3]]
    near_duplicates = [(300, f"{clean[6][1]} one more", "a")]
    docs, ids_by_stage = (
        create_test_df(
            spark,
            clean + low_quality + exact_duplicates + near_duplicates,
            SOURCE_DOCUMENT_SCHEMA,
        ),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in clean + exact_duplicates + near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        row[0] for row in clean + near_duplicates
    )
    assert ids_by_stage["near_dedup"] == Counter(row[0] for row in clean)
    counts_by_source = Counter(
        "abc"[doc_id % 3] for doc_id in ids_by_stage["source_mixing"].elements()
    )
    assert counts_by_source == {"a": 40, "b": 17, "c": 33}
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    docs = create_test_df(spark, [(*row, None) for row in rows], SOURCE_DOCUMENT_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids == ({-3, 904, 905, 906, None} if rows else set())
