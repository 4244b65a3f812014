"""Command-line interface. See `python -m bidsift --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from bidsift.constants import HOLDOUT_FRACTION
from bidsift.errors import InputError
from bidsift.learning.experiment import ModelSettings
from bidsift.learning.families import MODEL_FAMILIES, Candidate
from bidsift.learning.training_set import TrainingBudget
from bidsift.operators.features import FeatureSettings
from bidsift.plans.deployment import DEFAULT_MODEL, RequestClassifier
from bidsift.plans.inputs import Inputs, InputPaths, read_requests
from bidsift.plans.preprocessing import VARIANTS, build_model_table
from bidsift.plans.workflow import STAGES, Workflow
from bidsift.queries.catalog import all_queries
from bidsift.session import build_session
from bidsift.sources import schemas
from bidsift.sources.tables import write_result, write_table


def _build_settings[Settings](
    settings_cls: type[Settings], args: argparse.Namespace, **kwargs: object
) -> Settings:
    """Build a settings dataclass from the CLI arguments that match its field names."""
    return settings_cls(
        **{
            field.name: getattr(args, field.name)
            for field in fields(settings_cls)
            if field.name in args
        },
        **kwargs,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    workflow = Workflow(
        spark,
        InputPaths(args.requests, args.scoring, args.specialties, args.agent_rules),
        args.output,
        _build_settings(FeatureSettings, args),
        _build_settings(
            ModelSettings, args, budget=_build_settings(TrainingBudget, args)
        ),
        args.variants,
    )
    print("Stages run:", ", ".join(workflow.run(args.stop_after)) or "none")


def _run_refit(spark: SparkSession, args: argparse.Namespace) -> None:
    input_paths = InputPaths(args.requests, None, args.specialties, args.agent_rules)
    inputs = Inputs.read(spark, input_paths, f"{args.output}/preprocessing/loaded")
    settings = _build_settings(FeatureSettings, args)
    tables = build_model_table(
        inputs, f"{args.output}/preprocessing", settings, with_holdout=False
    )
    candidates = (
        Candidate.original(args.hcp_family),
        Candidate.original(args.specialty_family),
    )
    RequestClassifier.fit(tables, *candidates).save(f"{args.output}/classifier")


def _run_refit_selected(spark: SparkSession, args: argparse.Namespace) -> None:
    workflow = Workflow.load(spark, args.workflow)
    RequestClassifier.refit_workflow(workflow, f"{args.output}/preprocessing").save(
        f"{args.output}/classifier"
    )


def _run_specialty(spark: SparkSession, args: argparse.Namespace) -> None:
    Workflow.load(spark, args.workflow).classify_specialty(
        args.binary_result, args.output
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    RequestClassifier.from_workflow(spark, args.workflow).save(
        f"{args.workflow}/classifier"
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    requests_df = read_requests(
        spark, args.scoring, schemas.SCORING_REQUESTS, f"{args.output}/loaded"
    )
    predictions_df = RequestClassifier.load(spark, args.classifier).classify(
        requests_df
    )
    write_result(predictions_df, f"{args.output}/result", schemas.FINAL_RESULT)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.data_dir)
    (
        write_table(result_df, f"{args.output}/{args.name}.parquet")
        if args.output
        else result_df
    ).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "bidsift", description="Label, featurise and classify ad bid requests."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument(
        "--requests", required=True, help="the labelled log, as Parquet or CSV"
    )
    training_parser.add_argument(
        "--specialties",
        required=True,
        help="the specialty code list, as Parquet or CSV",
    )
    training_parser.add_argument(
        "--agent-rules", help="user agent rules to use in place of the built-in ones"
    )
    training_parser.add_argument(
        "--output", required=True, help="the folder to write to"
    )
    training_parser.add_argument(
        "--class-from-user-mode",
        action="store_true",
        help="label by the user's leading specialty",
    )
    training_parser.add_argument(
        "--encode-out-of-fold",
        action="store_true",
        help="keep a row's label out of its encodings",
    )

    run_parser = subparsers.add_parser(
        "run", parents=[training_parser], help="run or resume the whole workflow"
    )
    run_parser.add_argument(
        "--scoring", required=True, help="the requests to classify, as Parquet or CSV"
    )
    run_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    run_parser.add_argument(
        "--holdout-share",
        type=float,
        default=HOLDOUT_FRACTION,
        help="0 searches on all labelled requests",
    )
    run_parser.add_argument(
        "--split-by-user",
        action="store_true",
        help="keep each user on one side of the split",
    )
    run_parser.add_argument(
        "--variants",
        nargs="*",
        choices=VARIANTS,
        default=list(VARIANTS),
        help="feature tables to store",
    )
    run_parser.add_argument(
        "--families",
        nargs="+",
        choices=MODEL_FAMILIES,
        default=ModelSettings.families,
        help="those compared",
    )
    run_parser.add_argument(
        "--tuning-draws", type=int, default=ModelSettings.tuning_draws
    )
    run_parser.add_argument(
        "--imputation-sweeps", type=int, default=ModelSettings.imputation_sweeps
    )
    run_parser.add_argument(
        "--cross-validate-ensembles",
        action="store_true",
        help="give blends and stacks fold scores too",
    )
    for budget_field in fields(TrainingBudget):
        run_parser.add_argument(
            f"--{budget_field.name.replace('_', '-')}",
            type=budget_field.type,
            default=budget_field.default,
        )
    run_parser.add_argument(
        "--parallelism",
        type=int,
        default=ModelSettings.parallelism,
        help="fits that run at a time",
    )
    run_parser.set_defaults(action=_run)

    refit_parser = subparsers.add_parser(
        "refit",
        parents=[training_parser],
        help="fit OUTPUT/classifier on all labelled requests",
    )
    refit_parser.add_argument(
        "--hcp-family", choices=MODEL_FAMILIES, default=DEFAULT_MODEL.family
    )
    refit_parser.add_argument(
        "--specialty-family", choices=MODEL_FAMILIES, default=DEFAULT_MODEL.family
    )
    refit_parser.set_defaults(action=_run_refit)

    refit_chosen_parser = subparsers.add_parser(
        "refit-chosen",
        help="refit a finished workflow's stacks on all labelled requests",
    )
    refit_chosen_parser.add_argument("workflow", help="the output folder of `run`")
    refit_chosen_parser.add_argument(
        "--output", required=True, help="the folder that gets OUTPUT/classifier"
    )
    refit_chosen_parser.set_defaults(action=_run_refit_selected)

    specialty_parser = subparsers.add_parser(
        "specialty", help="run the specialty job alone, on a given binary result"
    )
    specialty_parser.add_argument(
        "workflow",
        help="the output folder of `run`, finished at least up to preprocessing",
    )
    specialty_parser.add_argument(
        "--binary-result",
        required=True,
        help="CSV with id and is_hcp for every scoring request",
    )
    specialty_parser.add_argument(
        "--output", required=True, help="the folder to write to"
    )
    specialty_parser.set_defaults(action=_run_specialty)

    export_parser = subparsers.add_parser(
        "export", help="store a finished workflow's stacks as WORKFLOW/classifier"
    )
    export_parser.add_argument("workflow", help="the output folder of `run`")
    export_parser.set_defaults(action=_run_export)

    score_parser = subparsers.add_parser(
        "score", help="classify raw requests with a stored classifier"
    )
    score_parser.add_argument(
        "--classifier",
        required=True,
        help="the folder that `refit`, `refit-chosen` or `export` wrote",
    )
    score_parser.add_argument(
        "--scoring", required=True, help="the requests to classify, as Parquet or CSV"
    )
    score_parser.add_argument("--output", required=True, help="the folder to write to")
    score_parser.set_defaults(action=_run_score)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder and show its first rows"
    )
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query_parser.add_argument(
        "data_dir", help="a folder with the input tables as <name>.parquet"
    )
    query_parser.add_argument(
        "--output", help="also store the whole result as OUTPUT/<name>.parquet"
    )
    query_parser.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query_fn).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bidsift").setLevel(logging.INFO)
    try:
        args.action(
            build_session(
                args.master, dict(item.partition("=")[::2] for item in args.conf)
            ),
            args,
        )
    except InputError as error:
        parser.exit(1, f"bidsift: {error}\n")
