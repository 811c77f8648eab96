"""Run one training-data operator on Parquet tables, and write its result to a new folder.

Commands that return documents preserve their columns, so commands can be chained.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from cartlake.frames import create_report_df
from cartlake.llm import stored
from cartlake.llm.decision_list import drop_rejected, learn_decision_list
from cartlake.llm.line_dedup import dedup_batch, dedup_lines
from cartlake.llm.mixing import document_sizes, apply_mix_plan, plan_mix
from cartlake.llm.neighbours import build_index, search
from cartlake.llm.packing import pack, assemble_sequences
from cartlake.llm.repeats import deduplicate_passages
from cartlake.llm.revisits import resolve_revisits
from cartlake.llm.rule_ensemble import fit_rule_ensemble, score_quality
from cartlake.llm.simhash import drop_near_duplicates
from cartlake.llm.sorted_runs import LineRuns
from cartlake.llm.token_counts import count_tokens
from cartlake.llm.warc import read_warc
from cartlake.session import build_session
from cartlake.sources import files

log = logging.getLogger(__name__)

Model = TypeVar("Model")


def _revisits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resolve not-modified revisit records in WARC files to their original payloads."""
    return resolve_revisits(read_warc(spark, args.input))


def _model(
    spark: SparkSession,
    args: Namespace,
    train: Callable[..., Model],
    save: Callable,
    load: Callable,
) -> Model:
    """Train on ``--labels`` and save to ``--model`` if given. Without labels, load the saved model."""
    if not args.labels and not args.model:
        raise SystemExit("give --labels, --model or both")
    if not args.labels:
        return load(spark, args.model)
    model = train(spark.read.parquet(args.input), spark.read.parquet(args.labels))
    if args.model:
        save(spark, args.model, model)
    return model


def _filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that pass learned quality rules, and log those rules."""
    rules = _model(
        spark,
        args,
        learn_decision_list,
        stored.save_decision_list,
        stored.load_decision_list,
    )
    for rule in rules:
        log.info("rejecting where %s", rule)
    return drop_rejected(spark.read.parquet(args.input), rules)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a learned quality classifier's score to every document."""
    model = _model(
        spark,
        args,
        fit_rule_ensemble,
        stored.save_rule_ensemble,
        stored.load_rule_ensemble,
    )
    return score_quality(spark.read.parquet(args.input), model)


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove lines that are duplicated across many documents in a corpus."""
    return dedup_lines(spark.read.parquet(args.input), args.min_docs)


def _new_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally deduplicate lines in a new batch of documents, using counts from all batches so far."""
    return dedup_batch(
        spark.read.parquet(args.input),
        LineRuns(spark, args.runs_dir, args.min_docs),
        args.batch,
    )


def _repeats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate long passages in the documents, keeping the first occurrence."""
    return deduplicate_passages(spark.read.parquet(args.input), args.min_bytes)


def _near_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), max_distance=args.max_distance
    )


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsample or downsample sources to their target weights, and shuffle the result into shards."""
    docs = spark.read.parquet(args.input)
    weights = create_report_df(spark, args.weights, "source string, weight double")
    return apply_mix_plan(
        docs, plan_mix(document_sizes(docs), weights, args.share, seed=args.seed)
    )


def _tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the tokens of every document."""
    return count_tokens(spark.read.parquet(args.input), args.tokenizer)


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack the tokens of all documents into padded training sequences."""
    segments_df = pack(
        spark.read.parquet(args.input), args.tokenizer, args.end_id, args.length
    )
    return assemble_sequences(segments_df, args.pad_id, args.length)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each query's nearest vectors by inner product. The input is a table of vectors or a saved index."""
    if stored.index_exists(spark, args.input):
        index = stored.load_index(spark, args.input)
    else:
        index = build_index(spark.read.parquet(args.input))
    if args.keep_index:
        stored.save_index(spark, args.keep_index, index)
    return search(index, spark.read.parquet(args.queries), args.k, args.recall)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


_OPTIONS = {
    "--labels": {"help": "table of doc_id and quality, 0 or 1, to learn from"},
    "--model": {
        "help": "new JSON file for what is learned; without --labels, the one to apply"
    },
    "--min-docs": {
        "type": int,
        "default": 3,
        "help": "documents that make a line common",
    },
    "--runs-dir": {
        "required": True,
        "help": "folder that remembers the lines of earlier batches",
    },
    "--batch": {
        "required": True,
        "help": "name of this batch; a name is counted only once",
    },
    "--min-bytes": {
        "type": int,
        "default": 200,
        "help": "length of the shortest repeat that is cut",
    },
    "--max-distance": {
        "type": int,
        "default": 3,
        "help": "bits in which near copies may differ",
    },
    "--weights": {
        "type": _parse_source_weight,
        "nargs": "+",
        "required": True,
        "metavar": "SOURCE=WEIGHT",
    },
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "size of the mix, as a multiple of the corpus",
    },
    "--seed": {"type": int, "default": 0},
    "--tokenizer": {
        "required": True,
        "help": "tokenizers file, or for counting also a SentencePiece .model",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "token that ends each document",
    },
    "--pad-id": {
        "type": int,
        "default": 0,
        "help": "token that fills the last sequence",
    },
    "--length": {"type": int, "default": 2048, "help": "tokens per sequence"},
    "--queries": {
        "required": True,
        "help": "table of vec_id and embedding, like the input",
    },
    "--keep-index": {
        "help": "folder for the index, which later searches can take as their input"
    },
    "--k": {"type": int, "default": 20, "help": "neighbours per query"},
    "--recall": {
        "type": float,
        "default": 0.96,
        "help": "share of the true neighbours to aim at",
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m cartlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[SparkSession, Namespace], DataFrame], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument(
            "output", help="folder for the result; it must not exist"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(job=job)

    add_command("revisits", _revisits)
    add_command("filter", _filter, "--labels", "--model")
    add_command("score", _score, "--labels", "--model")
    add_command("lines", _lines, "--min-docs")
    add_command("new-lines", _new_lines, "--runs-dir", "--batch", "--min-docs")
    add_command("repeats", _repeats, "--min-bytes")
    add_command("near-copies", _near_copies, "--max-distance")
    add_command("mix", _mix, "--weights", "--share", "--seed")
    add_command("tokens", _tokens, "--tokenizer")
    add_command("pack", _pack, "--tokenizer", "--end-id", "--pad-id", "--length")
    add_command("search", _search, "--queries", "--keep-index", "--k", "--recall")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session("cartlake.llm")
    # Fail fast: most operators run jobs eagerly, before Spark would reject an existing output path.
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.job(spark, args).write.parquet(args.output)
