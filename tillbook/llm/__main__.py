"""Apply one corpus operator to a table: `python -m tillbook.llm COMMAND INPUT OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.llm.chat import format_conversations, with_text_parts
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.mixing import mix_to_weights
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.quality import keep_good_documents
from tillbook.llm.recipe import training_mixture
from tillbook.llm.secrets import redact_secrets
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.warc import read_warc, write_warc
from tillbook.session import build_session


def _format_chats(turns: DataFrame) -> DataFrame:
    return format_conversations(
        turns if "parts" in turns.columns else with_text_parts(turns)
    )


# Commands that transform one Parquet table into another.
TRANSFORMS = {
    "extract-text": extract_main_text,
    "clean": keep_good_documents,
    "drop-near-duplicates": drop_near_duplicates,
    "cut-passages": remove_repeated_passages,
    "cut-bytes": remove_repeated_bytes,
    "redact": redact_secrets,
    "mix": lambda docs_df: mix_to_weights(docs_df, training_mixture()),
    "format-chats": _format_chats,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m tillbook.llm", description=__doc__)
    commands = ["write-warc", "read-warc", "decontaminate", *TRANSFORMS]
    parser.add_argument("command", choices=commands)
    parser.add_argument("input", help="a Parquet table, or for read-warc the archives")
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--benchmark", help="the Parquet table of items, for decontaminate"
    )
    args = parser.parse_args(argv)
    if (args.command == "decontaminate") != bool(args.benchmark):
        parser.error("--benchmark goes with decontaminate, and only with it")

    spark = build_session()
    if args.command == "read-warc":
        read_warc(spark, args.input).write.parquet(args.output)
    elif args.command == "write-warc":
        write_warc(spark.read.parquet(args.input), args.output)
    elif args.command == "decontaminate":
        input_dfs = map(spark.read.parquet, (args.input, args.benchmark))
        drop_contaminated(*input_dfs).write.parquet(args.output)
    else:
        TRANSFORMS[args.command](spark.read.parquet(args.input)).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
