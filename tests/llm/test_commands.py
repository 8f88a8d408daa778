"""End-to-end CLI test that converts synthetic pages to clean text."""

from tests.llm.corpus import words
from tillbook.llm.__main__ import main


def test_commands_chain_via_output_directories(spark, tmp_path):
    article = " ".join(words(60, "article")) + "."
    pages = [
        (1, "http://a.example/", f"<p>{article}<p>Read more"),
        (2, "about:blank", "<p>Hi."),
    ]
    pages_df = spark.createDataFrame(pages, "page_id long, url string, html string")
    pages_df.write.parquet(str(tmp_path / "pages"))
    for command, input_dir, output_dir in (
        ("write-warc", "pages", "archives"),
        ("read-warc", "archives", "records"),
        ("extract-text", "pages", "texts"),
        ("clean", "texts", "clean"),
    ):
        main([command, str(tmp_path / input_dir), str(tmp_path / output_dir)])
    records_df = spark.read.parquet(str(tmp_path / "records")).selectExpr(
        "url", "string(payload)"
    )
    assert sorted(records_df.collect()) == sorted(page[1:] for page in pages)
    clean_df = spark.read.parquet(str(tmp_path / "clean"))
    assert clean_df.select("page_id", "text").collect() == [(1, article)]
