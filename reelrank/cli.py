"""CLI for `python -m reelrank <job> ...`, with options derived from each job's signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.plans import (
    delivery,
    ingest,
    previews,
    ranker_release,
    ranking,
    retrieval,
    retrieval_data,
    retrieval_training,
    tuning,
    updates,
)
from reelrank.queries.runner import query
from reelrank.session import build_session
from reelrank.streaming import examples, user_state

JOBS = (
    ingest.ingest_feed,
    ingest.load_example_splits,
    ingest.infer_example_schema,
    ingest.validate_example_files,
    ingest.record_metrics,
    retrieval_data.prepare_retrieval_data,
    retrieval_data.estimate_age_boundaries,
    retrieval_data.fit_encoder,
    retrieval_data.fit_encoding_pipeline,
    retrieval_data.encode_examples,
    retrieval_training.profile_examples,
    retrieval_training.fit_two_tower,
    tuning.tune_two_tower,
    retrieval_training.compare_to_baseline,
    retrieval_training.gate_retrieval_model,
    retrieval_training.release_retrieval_model,
    retrieval.export_embeddings,
    retrieval.generate_candidates,
    retrieval.retrieve_for_profiles,
    retrieval.score_pairs,
    retrieval.build_movie_index,
    retrieval.search_movie_index,
    retrieval.evaluate_retrieval,
    ranking.prepare_ranking_data,
    ranking.train_ranker,
    ranking.continue_ranker_training,
    ranking.evaluate_ranker,
    ranking.build_scoring_dataset,
    ranking.evaluate_end_to_end,
    ranking.recommend,
    previews.preview_tower_switch,
    previews.compare_label_rules,
    ranker_release.publish_ranker,
    ranker_release.promote_rankers,
    ranker_release.release_ranker,
    ranker_release.train_both_stages,
    delivery.start_dataset,
    delivery.apply_delivery,
    updates.start_movie_state,
    updates.merge_rating_delivery,
    updates.start_user_embeddings,
    updates.upsert_user_embeddings,
    examples.stream_examples,
    examples.stream_daily_quality,
    user_state.stream_user_snapshot,
    user_state.stream_genre_preferences,
    user_state.stream_unseen_candidates,
    query,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(parser, name: str, annotation, default) -> None:
    flag = "--" + name.replace("_", "-")
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    arg_type, *_ = get_args(annotation) or [annotation]
    nargs = "+" if get_origin(annotation) is Sequence else None
    parser.add_argument(
        flag, type=arg_type, nargs=nargs, default=default, help="default: %(default)s"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job.

    Required parameters are positional. Settings dataclasses expand to one option per field.
    """
    parser = argparse.ArgumentParser(prog="reelrank")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif is_dataclass(parameter.default):
                group = subparser.add_argument_group(parameter.name)
                for field in fields(settings := parameter.default):
                    _add_option(
                        group, field.name, field.type, getattr(settings, field.name)
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def parse_job_args(argv: Sequence[str]) -> tuple[Callable, dict]:
    """Parse `argv` and return the selected job and its keyword arguments."""
    args = vars(build_parser().parse_args(argv))

    def resolve_arg(parameter: inspect.Parameter):
        if not is_dataclass(settings := parameter.default):
            return args[parameter.name]
        return type(settings)(
            **{field.name: args[field.name] for field in fields(settings)}
        )

    job = args["job"]
    return job, {
        parameter.name: resolve_arg(parameter) for parameter in _get_job_parameters(job)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a preview of its result."""
    job, job_kwargs = parse_job_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    result = job(build_session(f"reelrank {job.__name__}"), **job_kwargs)
    for output in result if isinstance(result, list) else [result]:
        if isinstance(output, StreamingQuery):
            output.awaitTermination()
        elif isinstance(output, DataFrame):
            output.select(output.columns[:12]).show()
        elif output is not None:
            print(json.dumps(output, indent=2))
