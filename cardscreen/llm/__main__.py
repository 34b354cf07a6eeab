"""Apply one corpus operator to a Parquet table, or convert ARC files, and write the result to a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardscreen.llm.bpe import encode_documents
from cardscreen.llm.chat import build_prefix_examples
from cardscreen.llm.exact_dedup import HashIndex, find_exact_duplicates
from cardscreen.llm.licenses import scan_licenses
from cardscreen.llm.near_dedup import find_near_duplicates
from cardscreen.llm.packing import (
    PackingConfig,
    assemble_sequences,
    tokenize_into_pieces,
    place_pieces,
)
from cardscreen.llm.quality import judge_quality
from cardscreen.llm.queries import (
    BYTE_BPE_RANKS,
    PACKING_END_ID,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from cardscreen.llm.substring_dedup import remove_repeated_windows
from cardscreen.llm.suffix_dedup import remove_repeated_passages
from cardscreen.llm.warc import convert_arc
from cardscreen.llm.workspace import workspace
from cardscreen.session import build_session


def _pack_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    config = PackingConfig(options.sequence_tokens)
    tokenizer_path = options.vocabulary or resolve_tokenizer_path(PACKING_TOKENIZER)
    return assemble_sequences(
        place_pieces(
            tokenize_into_pieces(docs, tokenizer_path, options.end_id, config), config
        )
    )


_OPERATORS: dict[str, Callable[[DataFrame, Namespace], DataFrame]] = {
    "quality": lambda docs, _: judge_quality(docs),
    "exact-duplicates": lambda docs, options: find_exact_duplicates(
        docs, options.index
    ),
    "extend-index": lambda docs, options: HashIndex(docs.sparkSession, options.index)
    .extend(docs)
    .groups(),
    "near-duplicates": lambda docs, _: find_near_duplicates(docs),
    "repeated-passages": lambda docs, _: remove_repeated_passages(
        docs, whole_characters=True
    ),
    "repeated-windows": lambda docs, _: remove_repeated_windows(docs),
    "licenses": lambda docs, _: scan_licenses(docs),
    "chat-examples": lambda turns, _: build_prefix_examples(turns),
    "encode": lambda docs, options: encode_documents(
        docs, options.vocabulary or resolve_tokenizer_path(BYTE_BPE_RANKS)
    ),
    "pack": _pack_documents,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected operator. Use ``--help`` to list the available operators."""
    parser = ArgumentParser(prog="python -m cardscreen.llm", description=__doc__)
    parser.add_argument("operator", choices=[*_OPERATORS, "convert-arc"])
    parser.add_argument("source", help="Parquet documents or chat turns, or ARC files")
    parser.add_argument("target", help="new folder for the result")
    parser.add_argument(
        "--index",
        help="folder of the index that exact-duplicates leaves, or extend-index adds to",
    )
    parser.add_argument(
        "--vocabulary",
        help="file for encode or pack, instead of the usual one in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--end-id",
        type=int,
        default=PACKING_END_ID,
        help="id that pack puts after each document",
    )
    parser.add_argument(
        "--sequence-tokens",
        type=int,
        default=PackingConfig.capacity,
        help="length of a packed sequence",
    )
    options = parser.parse_args(argv)
    if options.operator == "extend-index" and not options.index:
        parser.error("extend-index needs --index")

    spark = SparkSession.getActiveSession() or build_session()
    if options.operator == "convert-arc":
        convert_arc(spark, options.source, options.target).groupBy(
            "problem"
        ).count().show()
        return
    with workspace(spark):
        _OPERATORS[options.operator](
            spark.read.parquet(options.source), options
        ).write.parquet(options.target)


if __name__ == "__main__":
    main()
