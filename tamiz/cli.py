"""The command line: `python -m tamiz <command> --help`."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tamiz import commands
from tamiz.plans.catalog import describe_queries, discover_queries
from tamiz.session import build_session
from tamiz.settings import BACKBONES, DEFAULTS, MODES

log = logging.getLogger("tamiz")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0, or 1 after any error."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s", stream=sys.stdout)
    log.setLevel(logging.WARNING if options.quiet else logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except Exception:
        log.exception("The command failed.")
        return 1
    return 0


class _HelpStyle(
    argparse.ArgumentDefaultsHelpFormatter, argparse.RawDescriptionHelpFormatter
):
    """Shows the defaults, and keeps the lines of a command's closing text."""


class _Mode(argparse.Action):
    """If both heads are asked for, the hybrid one is trained."""

    def __call__(
        self,
        parser: ArgumentParser,
        options: argparse.Namespace,
        mode: str,
        flag: str | None = None,
    ) -> None:
        if {options.mode, mode} == {"dense_ablation", "hybrid"}:
            log.warning("Both heads were asked for; the hybrid one is trained.")
            mode = "hybrid"
        options.mode = mode


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tamiz",
        description="Prepare, train and evaluate text classifiers on Spark.",
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        added = choices.add_parser(
            name, help=summary, description=summary, formatter_class=_HelpStyle
        )
        added.add_argument(
            "--output",
            required=True,
            help="the folder for all results; created if absent",
        )
        added.add_argument(
            "--quiet", action="store_true", help="log neither progress nor reports"
        )
        for add_options in option_groups:
            add_options(added)
        added.set_defaults(command=action, **vars(DEFAULTS))
        return added

    command(commands.validate, _csv_options)

    ingest = command(commands.ingest, _csv_options)
    ingest.add_argument(
        "--per-file", action="store_true", help="give every file class codes of its own"
    )

    merge = command(commands.merge)
    merge.add_argument(
        "--delivery",
        required=True,
        help="a Parquet table: file_id, file_name, arrived_at, raw_bytes",
    )

    command(commands.balance, _csv_options, _text_options, _seed_option)
    command(
        commands.datasets, _csv_options, _text_options, _shape_options, _split_options
    )

    holdout = command(
        commands.holdout,
        _csv_options,
        _text_options,
        _shape_options,
        _split_options,
        _training_options,
    )
    holdout.add_argument(
        "--model", help="where to save the backbone, if not in OUTPUT/model"
    )

    command(
        commands.crossval,
        _csv_options,
        _text_options,
        _shape_options,
        _fold_options,
        _training_options,
    )

    score = command(commands.score)
    score.add_argument("--model", required=True, help="a saved model")
    score.add_argument("--texts", required=True, help="a Parquet table")
    score.add_argument("--text-column", default="text", help="its column of raw text")

    evaluate = command(commands.evaluate, _runs_option)
    evaluate.add_argument(
        "--scores", required=True, help="a Parquet table in the layout of eval_logits"
    )

    query = command(commands.query)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    query.add_argument(
        "--tables", required=True, help="the folder with the standard tables"
    )
    query.epilog = describe_queries()

    command(commands.follow_files, _stream_options, _text_options)

    follow_posts = command(commands.follow_posts, _stream_options)
    follow_posts.add_argument("--model", required=True, help="a saved model")
    follow_posts.add_argument(
        "--view",
        choices=commands.POST_VIEWS,
        default="verdicts",
        help="the table to keep",
    )

    follow_vocabulary = command(
        commands.follow_vocabulary, _stream_options, _text_options
    )
    follow_vocabulary.add_argument(
        "--vocab-size", type=int, help="entries of the vocabulary"
    )

    command(commands.follow_scores, _stream_options, _runs_option)
    return parser


def _csv_options(parser: ArgumentParser) -> None:
    either = parser.add_mutually_exclusive_group(required=True)
    either.add_argument("--csv", help="a labelled CSV file, or a folder of them")
    either.add_argument(
        "--csv-table",
        help="a Parquet table of such files: file_id, file_name, raw_bytes",
    )


def _text_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--language", default="spanish", help="use Spark's stopwords for this language"
    )
    parser.add_argument(
        "--stopwords", help="use this Parquet table of stopwords instead: word"
    )
    parser.add_argument("--lemmas", help="a Parquet table of lemmas: form, lemma")
    parser.add_argument(
        "--no-clean", action="store_true", help="only lower-case and drop punctuation"
    )


def _seed_option(parser: ArgumentParser) -> None:
    parser.add_argument("--seed", type=int, help="seed of all random choices")


def _shape_options(parser: ArgumentParser) -> None:
    parser.add_argument("--vocab-size", type=int, help="entries of the vocabulary")
    parser.add_argument(
        "--seq-len", type=int, help="tokens of a text that a model sees"
    )
    parser.add_argument("--batch-size", type=int, help="rows per mini-batch")


def _split_options(parser: ArgumentParser) -> None:
    _seed_option(parser)
    parser.add_argument(
        "--test-size", type=float, help="share of the rows kept for testing"
    )
    parser.add_argument(
        "--balance", action=BooleanOptionalAction, help="upsample the training side"
    )


def _fold_options(parser: ArgumentParser) -> None:
    _seed_option(parser)
    parser.add_argument("--folds", dest="n_folds", type=int, help="the number of folds")
    parser.add_argument(
        "--mode",
        choices=MODES,
        action=_Mode,
        help="evaluate the backbone, or a head on it",
    )
    parser.add_argument(
        "--cw-scale", type=float, help="factor on the weight of the rarest class"
    )
    parser.add_argument(
        "--tune-threshold",
        action="store_true",
        help="pick each fold's threshold by macro-F1",
    )
    parser.add_argument(
        "--upsample-folds",
        action="store_true",
        help="upsample each fold's training rows",
    )
    parser.add_argument(
        "--shuffle-folds", action=BooleanOptionalAction, help="assign folds at random"
    )
    parser.add_argument("--model", help="evaluate this saved model and train nothing")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the folds that an earlier attempt finished",
    )
    parser.add_argument(
        "--folds-at-once", type=int, help="folds to train side by side, if not all"
    )


def _training_options(parser: ArgumentParser) -> None:
    parser.add_argument("--backbone", choices=BACKBONES, help="the kind of network")
    parser.add_argument("--embedding-dim", type=int, help="values per token vector")
    parser.add_argument("--epochs", type=int, help="most epochs for the backbone")
    parser.add_argument(
        "--head-epochs", type=int, help="most epochs for the head, if not --epochs"
    )
    parser.add_argument(
        "--patience", type=int, help="epochs without gain before training stops"
    )
    parser.add_argument(
        "--min-gain",
        type=float,
        help="share by which the validation loss must fall for a gain",
    )
    parser.add_argument("--learning-rate", type=float, help="the first step size")
    parser.add_argument(
        "--head-learning-rate",
        type=float,
        help="the same for the head, if not --learning-rate",
    )
    parser.add_argument(
        "--shards",
        type=int,
        help="tasks whose weights are averaged, if not as many as fit the cores",
    )
    parser.add_argument(
        "--label-names",
        nargs="+",
        help="class names in code order, if not the labels as written",
    )


def _runs_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--runs", required=True, help="a Parquet table in the layout of cv_runs"
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="the folder in which new files arrive"
    )
    either = parser.add_mutually_exclusive_group()
    either.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else stop once caught up",
    )
    either.add_argument(
        "--snapshot",
        help="once caught up, store the whole current result in this folder",
    )
