"""Command-line interface for the batch jobs. Each command prints a one-line JSON summary of its output."""

import argparse
import importlib
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramsieve.functions.filters import NAMED_FILTERS, KeepList, Matching, TokenFilter
from gramsieve.jobs import classify, fetch, paste, selection, workflows
from gramsieve.jobs.run_inputs import Manifest, audit_inputs, read_manifest
from gramsieve.model import incremental
from gramsieve.model.classifier import train
from gramsieve.model.config import PROFILES, ModelConfig
from gramsieve.model.persistence import load_model, save_model
from gramsieve.operators.labels import parse_verdicts
from gramsieve.operators.terms import TermSpec
from gramsieve.plans.staging import materialize
from gramsieve.reporting import Reporter
from gramsieve.session import session_builder
from gramsieve.sources import corpus_store
from gramsieve.sources.corpus_files import read_corpus
from gramsieve.sources.file_sources import (
    FileSource,
    TableFileSource,
    create_file_source,
)
from gramsieve.sources.files import qualify_path
from gramsieve.sources.lines import read_lines
from gramsieve.sources.predictions import write_prediction_object

Command = Callable[[SparkSession, argparse.Namespace], dict]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        summary = args.command(spark, args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"gramsieve: {error}", file=sys.stderr)
        return 1
    print(json.dumps(summary))
    return 0


def _classify(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train on the training manifest, classify the test manifest, and evaluate."""
    config = _config(spark, args)
    result = classify.classify(
        *_load_run_inputs(spark, args),
        args.output,
        args.extension,
        config,
        _build_reporter(args),
    )
    if args.model:
        save_model(result.model, args.model)
    return _summarize_result(result, args)


def _select(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run classify with hyperparameters selected by cross-validation."""
    result = selection.select_and_classify(
        *_load_run_inputs(spark, args),
        output=args.output,
        model_path=args.model,
        extension=args.extension,
        candidates=selection.build_candidate_grid(
            args.orders, args.tokens, args.profiles, args.alphas
        ),
        n_folds=args.folds,
        reporter=_build_reporter(args),
    )
    selection_summary = asdict(result.chosen) | {
        "cv_accuracy": result.cv_accuracy[result.chosen]
    }
    return selection_summary | _summarize_result(result.classification, args)


def _audit(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Report manifest lines that would fail a strict run or distort its accuracy."""
    problems = audit_inputs(*_load_run_inputs(spark, args), args.extension)
    report = _build_reporter(args).report("audit", problems)
    return {"problems": _count_by(report.rows, "problem"), "report": report.path}


def _train(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Train on the files listed in a 'name, label' file and save the model."""
    config = _config(spark, args)
    files, labels = _load_labelled_files(spark, args)
    if config.counts_documents:
        version = save_model(train(files, labels, config), args.output)
    else:
        version = incremental.initialize_model(args.output, files, labels, config)
    return {"model": args.output, "version": version.number}


def _update(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Incrementally update a model saved by train with new files and corrected labels."""
    version = incremental.update_model(args.output, *_load_labelled_files(spark, args))
    return {"model": args.output, "version": version.number}


def _predict(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Classify files with a saved model."""
    model = load_model(spark, args.model)
    return _summarize_result(
        classify.publish(
            model, read_corpus(spark, args.corpus, decompress=True), args.output
        ),
        args,
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Copy the programs listed in a manifest from a bucket into a new or existing corpus store."""
    outcomes = fetch.fetch(
        read_lines(spark, args.manifest),
        args.source,
        args.file_type,
        args.output,
        _build_reporter(args),
    )
    summary = {"objects": _count_by(outcomes, "status"), "store": args.output}
    if args.export:
        summary["files"] = corpus_store.export_files(spark, args.output, args.export)
    return summary


def _download(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Download the programs listed in a manifest from a bucket to a folder as individual NAME.TYPE files."""
    manifest = read_lines(spark, args.manifest)
    outcomes = fetch.fetch_files(
        manifest, args.source, args.file_type, args.output, _build_reporter(args)
    )
    return {"objects": _count_by(outcomes, "status"), "files": args.output}


def _triage(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Fetch the programs listed in a manifest into a corpus store and classify them with a saved model."""
    manifest = read_lines(spark, args.manifest)
    outcomes = workflows.fetch_and_classify(
        manifest,
        args.source,
        args.corpus_store,
        args.model,
        args.output,
        args.file_type,
        _build_reporter(args),
    )
    return {"objects": _count_by(outcomes, "status"), "predictions": args.output}


def _paste(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Join a manifest and its label file by line number into 'name, label' lines."""
    return {"lines": paste.paste_files(spark, args.names, args.labels, args.output)}


def _query(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a built-in query on a data folder and write its result to a new Parquet folder."""
    topic, _, name = args.name.partition(".")
    try:
        query = getattr(importlib.import_module(f"gramsieve.queries.{topic}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(f"There is no query {args.name}") from error
    query(spark, args.data).write.parquet(args.output)
    return {"result": args.output}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gramsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, output_help: str, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--output", required=True, help=output_help)
        for add_group in option_groups:
            add_group(subparser)
        return subparser

    subparser = add_command(
        "classify",
        _classify,
        "where predictions go",
        _add_run_options,
        _add_model_options,
        _add_export_options,
    )
    subparser.add_argument("--model", help="also save the model here")

    subparser = add_command(
        "select", _select, "where predictions go", _add_run_options, _add_export_options
    )
    subparser.add_argument(
        "--model", required=True, help="where the chosen model is saved"
    )
    subparser.add_argument("--orders", type=int, nargs="+", default=selection.ORDERS)
    subparser.add_argument(
        "--tokens", choices=NAMED_FILTERS, nargs="+", default=selection.TOKEN_FILTERS
    )
    subparser.add_argument(
        "--profiles", choices=PROFILES, nargs="+", default=tuple(PROFILES)
    )
    subparser.add_argument("--alphas", type=float, nargs="+", default=selection.ALPHAS)
    subparser.add_argument("--folds", type=int, default=selection.N_FOLDS)

    add_command("audit", _audit, "where the report goes", _add_run_options)
    add_command(
        "train",
        _train,
        "where the model is saved",
        _add_corpus_options,
        _add_label_correction_options,
        _add_model_options,
    )
    add_command(
        "update",
        _update,
        "the saved model",
        _add_corpus_options,
        _add_label_correction_options,
    )

    subparser = add_command(
        "predict",
        _predict,
        "where predictions go",
        _add_corpus_options,
        _add_export_options,
    )
    subparser.add_argument("--model", required=True, help="a saved model")

    subparser = add_command("fetch", _fetch, "the corpus store", _add_bucket_options)
    subparser.add_argument(
        "--file-type", required=True, nargs="+", choices=fetch.FILE_TYPES
    )
    subparser.add_argument(
        "--export", help="also write the objects as loose files below this folder"
    )

    subparser = add_command(
        "download", _download, "the folder for the files", _add_bucket_options
    )
    subparser.add_argument(
        "--file-type", required=True, nargs="+", choices=fetch.FILE_TYPES
    )

    subparser = add_command(
        "triage", _triage, "where predictions go", _add_bucket_options
    )
    subparser.add_argument("--file-type", default="bytes", choices=fetch.FILE_TYPES)
    subparser.add_argument(
        "--corpus-store", required=True, help="where the fetched objects are kept"
    )
    subparser.add_argument("--model", required=True, help="a saved model")

    subparser = add_command("paste", _paste, "where the lines go")
    subparser.add_argument(
        "--names", required=True, help="the file for the left column"
    )
    subparser.add_argument(
        "--labels", required=True, help="the file for the right column"
    )

    subparser = add_command("query", _query, "a folder that does not exist yet")
    subparser.add_argument(
        "name", help="topic.query, such as evaluation.confusion_matrix"
    )
    subparser.add_argument("--data", required=True, help="the folder of Parquet tables")
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--train-folder",
        required=True,
        help="the folder below which training names lie",
    )
    parser.add_argument("--train-manifest", required=True, help="one name per line")
    parser.add_argument(
        "--train-labels",
        required=True,
        help="one label per line of the training manifest",
    )
    parser.add_argument("--test-folder", help="defaults to the training folder")
    parser.add_argument("--test-manifest", required=True, help="one name per line")
    parser.add_argument(
        "--expected-labels", help="one label per line of the test manifest"
    )
    parser.add_argument(
        "--extension", default="", help="appended to every name, with its dot"
    )
    parser.add_argument(
        "--corpus-store", help="read from this store, whose folders are bytes and asm"
    )
    _add_strict_option(parser)


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("-n", type=int, default=1, help="the n-gram order")
    parser.add_argument("--alpha", type=float, default=1.0, help="additive smoothing")
    parser.add_argument("--profile", choices=PROFILES, default="compat")
    parser.add_argument(
        "--vocab-size", type=float, help="replaces the profile's vocabulary size"
    )
    parser.add_argument(
        "--min-docs", type=int, help="drop terms that fewer training documents contain"
    )
    parser.add_argument("--buckets", type=int, help="hash terms into this many buckets")
    filter_group = parser.add_mutually_exclusive_group()
    filter_group.add_argument(
        "--tokens", choices=NAMED_FILTERS, default="all", help="which tokens to keep"
    )
    filter_group.add_argument(
        "--token-pattern", help="keep tokens that match this regular expression"
    )
    filter_group.add_argument(
        "--keep-list", help="keep the tokens listed in this file, one per line"
    )


def _add_bucket_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--manifest", required=True, help="one program name per line")
    parser.add_argument(
        "--source",
        required=True,
        help="folder or HTTP address that holds TYPE/NAME.TYPE",
    )
    _add_strict_option(parser)


def _add_corpus_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--corpus", required=True, nargs="+", help="folders, files or wildcard patterns"
    )


def _add_label_correction_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--labels", required=True, help="a file of 'name, label' lines")
    _add_strict_option(parser)


def _add_export_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--object-output",
        help="also write a JSON object from id to label into this folder",
    )
    parser.add_argument(
        "--object-parts",
        type=int,
        default=1,
        help="share the ids among this many objects",
    )


def _add_strict_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on faulty input instead of reporting it",
    )


def _load_run_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[FileSource, Manifest, Manifest]:
    train_folder = args.train_folder
    test_folder = args.test_folder or args.train_folder
    if args.corpus_store:
        source = TableFileSource(
            corpus_store.read_stored_files(spark, args.corpus_store)
        )
    else:
        train_folder = qualify_path(spark, train_folder)
        test_folder = qualify_path(spark, test_folder)
        source = create_file_source(spark, [train_folder, test_folder])
    return (
        source,
        read_manifest(spark, train_folder, args.train_manifest, args.train_labels),
        read_manifest(spark, test_folder, args.test_manifest, args.expected_labels),
    )


def _load_labelled_files(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    # Names in the paste command's output may have a directory prefix, which is not part of the document id.
    lines = read_lines(
        spark, args.labels, mapper=lambda line: F.regexp_replace(line, r"\A[^,]*/", "")
    )
    reporter = _build_reporter(args)
    labels = materialize(parse_verdicts(lines, reporter).drop("line_no"))
    files = read_corpus(spark, args.corpus, decompress=True)
    if args.command is _train:
        reporter.report(
            "unlabelled_files",
            files.select("path", "doc_id").join(labels, "doc_id", "left_anti"),
        )
    return files, labels


def _config(spark: SparkSession, args: argparse.Namespace) -> ModelConfig:
    terms = TermSpec(args.n, _build_token_filter(spark, args), args.buckets)
    vocab_override = {} if args.vocab_size is None else {"vocab_size": args.vocab_size}
    return ModelConfig.profile(
        args.profile,
        terms=terms,
        alpha=args.alpha,
        min_docs=args.min_docs,
        **vocab_override,
    )


def _build_token_filter(spark: SparkSession, args: argparse.Namespace) -> TokenFilter:
    if args.keep_list:
        return KeepList(spark.read.text(args.keep_list).toDF("token"))
    return (
        Matching(args.token_pattern)
        if args.token_pattern
        else NAMED_FILTERS[args.tokens]
    )


def _build_reporter(args: argparse.Namespace) -> Reporter:
    return Reporter(f"{args.output}/_reports", args.strict)


def _summarize_result(
    result: classify.ClassificationResult, args: argparse.Namespace
) -> dict:
    summary = {"predictions": result.folder}
    if args.object_output:
        write_prediction_object(
            result.predictions, args.object_output, args.object_parts
        )
        summary["prediction_object"] = args.object_output
    return (
        summary
        if result.accuracy is None
        else summary | result.accuracy.first().asDict()
    )


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(sorted(map(tuple, df.groupBy(column).count().collect())))
