"""Command-line interface with one subcommand per job, generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import Any, Literal, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from kentro.jobs import centroids, clustering, ingest, saved_models
from kentro.session import get_or_create_session
from kentro.streaming import files, keyed, logs, scoring, words
from kentro.streaming.deliveries import drain

JOBS = (
    ingest.ingest_vector_files,
    ingest.table_to_points,
    ingest.extract_snapshots,
    ingest.count_words,
    ingest.validate_vector_files,
    ingest.validate_points,
    ingest.validate_checkpoint,
    clustering.cluster_files,
    clustering.two_stage_cluster_files,
    clustering.cluster_points,
    clustering.cluster_and_reassign,
    clustering.save_checkpoint,
    centroids.summarize_and_refine,
    centroids.refine_and_label,
    centroids.recluster_log,
    centroids.recluster_models,
    centroids.lloyd_files,
    centroids.learn_files,
    centroids.learn_table,
    centroids.label_table,
    saved_models.assign_points,
    saved_models.publish_snapshots,
    saved_models.resume_clustering,
    saved_models.backfill_clustering,
    saved_models.resume_two_stage,
    saved_models.route_candidates,
    saved_models.upsert_centers,
    files.stream_lines,
    files.stream_ingest,
    files.stream_cluster_files,
    files.stream_two_stage,
    keyed.stream_cluster_points,
    keyed.stream_snapshots,
    keyed.stream_centroids,
    keyed.stream_messages,
    keyed.stream_timed_snapshots,
    scoring.stream_weights,
    scoring.stream_screen,
    logs.stream_recluster,
    words.stream_word_count,
    words.stream_frequent_words,
)


def _argument_options(annotation: Any) -> dict[str, Any]:
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    return {"type": annotation}


def _configure_subcommand(subparser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job, eval_str=True)
    for name, parameter in list(signature.parameters.items())[1:]:
        kwargs = _argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            subparser.add_argument(name, **kwargs)
        else:
            option = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                option, default=parameter.default, help="(%(default)s)", **kwargs
            )
    if (
        signature.return_annotation is StreamingQuery
        and "input_path" in signature.parameters
    ):
        subparser.add_argument(
            "--once", action="store_true", help="stop when no input is left"
        )
    subparser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kentro", description="Cluster vectors with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        _configure_subcommand(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    once = arguments.pop("once", False)
    result = job(get_or_create_session(), **arguments)
    if once:
        drain(result)
        result.stop()
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
