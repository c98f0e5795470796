"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence

from rentlens import commands
from rentlens.jobs.publish import (
    JOBS,
    Job,
    publish_detail_changes,
    publish_score_changes,
)
from rentlens.queries import catalog
from rentlens.session import build_session
from rentlens.sources.schemas import SCRAPED_TABLES


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rentlens").setLevel(logging.INFO)
    try:
        args.action(build_session(f"rentlens {args.command}"), args)
    except commands.UsageError as error:
        parser.error(str(error))


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="rentlens", description="Score, publish and rank rental listings."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        action: Callable,
        *arg_adders: Callable,
        help_from: Callable | None = None,
    ):
        summary = (help_from or action).__doc__.splitlines()[0].replace("`", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(
            action=action, word_list=None, learned_model=None, onnx_model=None
        )
        for add_args in arg_adders:
            add_args(subparser)
        return subparser

    incremental_jobs = {
        "changed-details": Job(publish_detail_changes, ()),
        "changed-scores": Job(publish_score_changes, SCRAPED_TABLES),
    }
    extra_arg_adders = {
        "review": [_add_scorer_args],
        "changed-scores": [_add_scorer_args, _add_purge_arg],
    }
    for name, job in (JOBS | incremental_jobs).items():
        arg_adders = (
            _add_publish_args,
            _add_publish_mode_args,
            *extra_arg_adders.get(name, ()),
        )
        add_command(
            name, commands.publish_one, *arg_adders, help_from=job.publish
        ).set_defaults(job=job)
    multi_job_arg_adders = _add_publish_args, _add_scorer_args, _add_job_selection_args
    add_command(
        "publish-all",
        commands.publish_all,
        *multi_job_arg_adders,
        _add_publish_mode_args,
    ).add_argument(
        "--at-once",
        type=int,
        choices=range(1, len(JOBS) + 1),
        default=1,
        help="jobs side by side",
    )
    gated_parser = add_command(
        "publish-gated", commands.publish_gated, *multi_job_arg_adders
    )
    gated_parser.set_defaults(strict=True, ordered=True)
    add_command(
        "retire", commands.retire, _add_source_arg, _add_sink_args, _add_run_folder_arg
    )
    add_command(
        "snapshot", commands.snapshot, _add_scraped_source_args, _add_output_arg
    )
    add_command(
        "rank",
        commands.rank,
        _add_scraped_source_args,
        _add_output_arg,
        _add_scorer_args,
    ).add_argument(
        "--weights",
        **_key_value_arg_options(float),
        help="such as amenity_score=2 review_score=1",
    )
    add_command("areas", commands.areas, _add_source_arg, _add_output_arg).add_argument(
        "--areas",
        nargs="+",
        type=int,
        default=(),
        help="ZIPs without their last three digits",
    )
    add_command(
        "search",
        commands.search,
        _add_source_arg,
        _add_output_arg,
        _add_optional_zips_arg,
        _add_bounds_args,
    )
    add_command(
        "query",
        commands.query,
        _add_source_arg,
        _add_output_arg,
        _add_optional_zips_arg,
    ).add_argument(
        "name", choices=catalog(), metavar="NAME", help="one of: %(choices)s"
    )
    add_command(
        "follow",
        commands.follow,
        _add_stream_job_args,
        _add_streaming_args,
        _add_optional_zips_arg,
        _add_sink_args,
        _add_scorer_args,
    )
    add_command("archive", commands.archive, _add_streaming_args, _add_output_arg)
    return parser


def _add_source_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a snapshot"
    )


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write to")


def _add_optional_zips_arg(parser: ArgumentParser) -> None:
    parser.add_argument("--zips", nargs="+", type=int, help="the ZIPs to cover")


def _add_scraped_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("--source", help="folder of Parquet tables, or a snapshot")
    parser.add_argument(
        "--jdbc-options", metavar="FILE", help="JSON with url, user and password"
    )
    parser.add_argument(
        "--zips", nargs="+", type=int, required=True, help="the ZIPs to cover"
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="JDBC connections per table"
    )
    parser.add_argument(
        "--relations", **_key_value_arg_options(str), help="table names in the database"
    )


def _add_sink_args(parser: ArgumentParser) -> None:
    sink_group = parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--kafka-sink", metavar="FILE", help="JSON with Kafka connector options"
    )
    sink_group.add_argument(
        "--folder-sink", metavar="FOLDER", help="write the records as Parquet"
    )


def _add_run_folder_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-folder",
        required=True,
        help="the state of this run; give it again to restart",
    )


def _add_publish_args(parser: ArgumentParser) -> None:
    _add_scraped_source_args(parser)
    _add_sink_args(parser)
    _add_run_folder_arg(parser)


def _add_purge_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--purge", action="store_true", help="delete the scores of other ZIPs"
    )


def _add_publish_mode_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on bad rows or null scores"
    )
    parser.add_argument(
        "--ordered", action="store_true", help="send in rising property order"
    )


def _add_job_selection_args(parser: ArgumentParser) -> None:
    parser.add_argument("--jobs", nargs="+", choices=JOBS, default=list(JOBS))


def _add_scorer_args(parser: ArgumentParser) -> None:
    scorer_group = parser.add_mutually_exclusive_group()
    scorer_group.add_argument(
        "--word-list", metavar="PATH", help="Parquet table of word and polarity"
    )
    scorer_group.add_argument(
        "--learned-model", metavar="FOLDER", help="a stored sentiment model"
    )
    scorer_group.add_argument(
        "--onnx-model", metavar="FOLDER", help="model.onnx and tokenizer.json"
    )


def _add_bounds_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at-least", **_key_value_arg_options(float), help="such as reviewscore=5"
    )
    parser.add_argument(
        "--at-most", **_key_value_arg_options(float), help="such as maxprice=2500"
    )


def _add_stream_job_args(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_JOBS)
    parser.add_argument(
        "--source", help="folder with the static tables that the job needs"
    )


def _add_streaming_args(parser: ArgumentParser) -> None:
    _add_run_folder_arg(parser)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", metavar="FOLDER", help="where new Parquet files arrive"
    )
    source_group.add_argument(
        "--kafka-source", metavar="FILE", help="JSON with Kafka connector options"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="limit for a landing folder"
    )
    parser.add_argument(
        "--every", help="such as '30 seconds'; without it, stop when caught up"
    )


def _key_value_arg_options(value_type: Callable[[str], object]) -> dict:
    """Return `add_argument` kwargs for an option that takes a list of NAME=VALUE pairs."""

    def parse_key_value(text: str) -> tuple[str, object]:
        name, separator, value = text.partition("=")
        if not separator:
            raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
        return name, value_type(value)

    return {
        "nargs": "+",
        "type": parse_key_value,
        "default": (),
        "metavar": "NAME=VALUE",
    }
