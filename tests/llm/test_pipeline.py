"""End-to-end tests for the corpus pipeline. The secret token is a fake test value."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_prose, with_conflicting_columns
from tillbook.sources.scratch import Scratch

ARTICLE = make_prose(200, "article")
QUESTION = make_prose(20, "question")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    documents(spark, []).write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    rows = [
        *[(1, ARTICLE + "\nHome | News | About")] * 2,
        (2, ARTICLE + " More."),
        (3, make_prose(60, "leak") + "\n" + QUESTION),
        (4, make_prose(60, "secret") + " token=m4deUpValue is mine."),
        (5, make_prose(30_000, "long"), "de", "src1"),
        (None, make_prose(60, "nameless"), None, None),
        *[(6, None), (7, ""), (8, "spam " * 100)],
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0L AS n_chars"
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = Scratch(spark).spill(stage(spark, docs, data_dir))
        results[name] = docs.collect()
        assert all(
            row.n_chars == len(row.text) and row.key == "mine" for row in results[name]
        )

    ids = {
        name: sorted(row.doc_id or 0 for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids["quality_rules"] == [0, 1, 1, 2, 3, 4, 5]
    assert ids["near_dedup"] == [0, 1, 3, 4, 5]
    assert ids["decontamination"] == ids["secret_scan"] == [0, 1, 4, 5]
    # The web documents fall far short of their target weight, so they are sampled in both epochs.
    assert ids["source_mixing"] == [0, 0, 1, 1, 4, 4, 5]
    texts = {row.doc_id: row.text for row in results["source_mixing"]}
    assert texts[1] == ARTICLE and texts[4].endswith(" token=[SECRET] is mine.")


def test_empty_corpus_produces_empty_mixture(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
