"""Run a corpus operator on a Parquet table and write its full output to a directory."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.llm.byte_bpe import encode_documents
from footprint_mart.llm.chat import format_conversations
from footprint_mart.llm.exact_dedup import HashIndex, drop_exact_duplicates
from footprint_mart.llm.packing import pack_documents
from footprint_mart.llm.pivot_search import PivotIndex, quantize_embedding
from footprint_mart.llm.sharding import assign_shards, write_shards
from footprint_mart.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, drop_near_duplicates
from footprint_mart.llm.token_counts import TokenLedger, count_tokens
from footprint_mart.llm.token_shards import write_token_shards
from footprint_mart.llm.toxicity import ToxicityModel, drop_toxic
from footprint_mart.runtime import materialize, scratch_scope
from footprint_mart.session import build_session

Args = argparse.Namespace
# A handler returns the DataFrame to write, or None if it writes its own output.
Handler = Callable[[DataFrame, Args], DataFrame | None]

_OPTIONS = {
    "--labels": {"required": True, "help": "Parquet table of doc_id and toxic"},
    "--model": {"required": True, "help": "file written by train-toxicity"},
    "--index": {"help": "folder written by index; texts that it holds go too"},
    "--batch-id": {
        "required": True,
        "help": "name of the batch; a known one changes nothing",
    },
    "--deleted": {"help": "Parquet table of the doc_id to take out first"},
    "--shingle-words": {
        "type": int,
        "default": SHINGLE_WORDS,
        "help": "words in a shingle",
    },
    "--max-distance": {
        "type": int,
        "default": MAX_DISTANCE,
        "help": "bits that may differ",
    },
    "--tokenizer": {"required": True, "help": "a .json file of the tokenizers library"},
    "--ranks": {"required": True, "help": "a .tiktoken file"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends every document",
    },
    "--window": {"type": int, "default": 2048, "help": "tokens in a sequence"},
    "--shards": {"type": int, "required": True, "help": "number of shards"},
    "--seed": {"type": int, "default": 0, "help": "the same seed gives the same order"},
    "--key": {"default": "doc_id", "help": "the column that numbers the rows"},
    "--queries": {"required": True, "help": "Parquet table of vec_id and embedding"},
    "--neighbours": {"type": int, "default": 20, "help": "matches for each query"},
    "--scale": {
        "type": int,
        "default": 64,
        "help": "components become floor(scale * x)",
    },
}

_commands: dict[str, tuple[Handler, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands[name] = (handler, options)
        return handler

    return register


@_register_command("train-toxicity", "--labels")
def _train_toxicity(docs: DataFrame, args: Args) -> None:
    """Train a toxicity model and save it to a single file."""
    spark = docs.sparkSession
    ToxicityModel.train(docs, spark.read.parquet(args.labels)).save(spark, args.output)


@_register_command("drop-toxic", "--model")
def _drop_toxic(docs: DataFrame, args: Args) -> DataFrame:
    """Filter out documents that a saved model classifies as toxic."""
    return drop_toxic(docs, ToxicityModel.load(docs.sparkSession, args.model))


@_register_command("index", "--batch-id")
def _index_documents(docs: DataFrame, args: Args) -> None:
    """Add documents to the hash index in the output directory, creating it on the first batch."""
    try:
        index = HashIndex.open(docs.sparkSession, args.output)
    except FileNotFoundError:
        HashIndex.build(docs, args.output, batch_id=args.batch_id)
    else:
        index.insert(docs, args.batch_id)


@_register_command("drop-copies", "--index")
def _deduplicate_exact(docs: DataFrame, args: Args) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    deduplicated_df = drop_exact_duplicates(docs)
    if not args.index:
        return deduplicated_df
    return HashIndex.open(docs.sparkSession, args.index).unseen(
        materialize(deduplicated_df)
    )


@_register_command("drop-near-copies", "--shingle-words", "--max-distance")
def _deduplicate_near(docs: DataFrame, args: Args) -> DataFrame:
    """Keep one document from each group of SimHash near-duplicates."""
    return drop_near_duplicates(docs, args.shingle_words, args.max_distance)


@_register_command("pack", "--tokenizer", "--end-id", "--window")
def _pack(docs: DataFrame, args: Args) -> DataFrame:
    """Tokenise documents and pack them into training sequences."""
    return pack_documents(docs, args.tokenizer, end_id=args.end_id, window=args.window)


@_register_command("shuffle", "--shards", "--seed", "--key")
def _shuffle(rows: DataFrame, args: Args) -> None:
    """Shuffle rows deterministically into one subdirectory per shard."""
    write_shards(assign_shards(rows, args.shards, args.seed, args.key), args.output)


@_register_command("token-shards", "--tokenizer", "--end-id")
def _write_token_shards(docs: DataFrame, args: Args) -> None:
    """Write the documents' tokens as searchable wavelet-matrix files."""
    write_token_shards(docs, args.output, args.tokenizer, end_id=args.end_id)


@_register_command("encode", "--ranks")
def _encode(docs: DataFrame, args: Args) -> DataFrame:
    """Encode documents with byte-level BPE."""
    return encode_documents(docs, args.ranks)


@_register_command("format-chats", "--ranks")
def _format_chats(turns: DataFrame, args: Args) -> DataFrame:
    """Encode conversations as token ids with loss masks."""
    return format_conversations(turns, args.ranks)


@_register_command("count-tokens", "--tokenizer", "--batch-id", "--deleted")
def _count_tokens(docs: DataFrame, args: Args) -> None:
    """Upsert document token counts into the token ledger in the output directory."""
    spark = docs.sparkSession
    ledger = TokenLedger(spark, args.output)
    deleted_df = spark.read.parquet(args.deleted) if args.deleted else None
    ledger.commit(args.batch_id, count_tokens(docs, args.tokenizer), deleted_df)
    for version, *sums in (
        ledger.totals().groupBy("tokenizer").sum("documents", "tokens").collect()
    ):
        print("{}: {} documents, {} tokens".format(version, *sums))


@_register_command("search", "--queries", "--neighbours", "--scale")
def _search(embeddings: DataFrame, args: Args) -> DataFrame:
    """Find each query's top-k neighbours by inner product, excluding the query itself."""
    columns = "vec_id", quantize_embedding("embedding", args.scale).alias("vector")
    queries = embeddings.sparkSession.read.parquet(args.queries).select(*columns)
    return PivotIndex.build(embeddings.select(*columns)).search(
        queries, args.neighbours
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="footprint_mart.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _commands.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input", help="the Parquet table to read")
        command.add_argument("output", help="where to write; nothing is overwritten")
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    handler, _ = _commands[args.command]
    with scratch_scope(spark):
        result = handler(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.parquet(args.output)
