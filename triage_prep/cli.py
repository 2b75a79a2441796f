"""Turn labelled security events into instruction data, and score models on it."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from triage_prep import plans, schemas
from triage_prep.operators.tokenizer import read_vocabulary
from triage_prep.plans import (
    daily_examples,
    dataset,
    deliveries,
    evaluation,
    ingest,
    prompting,
    response_store,
    run_reports,
    training_data,
)
from triage_prep.session import build_session
from triage_prep.sinks.files import write_table
from triage_prep.sources import examples
from triage_prep.sources.events import UnusableExport, read_event_files
from triage_prep.sources.requests import read_typed_prompts
from triage_prep.streaming import (
    balanced_sample,
    chat_transcripts,
    hourly_counts,
    instruction_examples,
    request_outcomes,
    scoreboard,
    triage_requests,
)
from triage_prep.streaming.common import read_parquet_stream

log = logging.getLogger(__name__)

# Maps each streaming command to its job module and the input stream schemas for its ``start``.
STREAMS = {
    "stream-examples": (instruction_examples, {"events": schemas.EVENT_SCHEMA}),
    "stream-hourly-counts": (hourly_counts, {"events": schemas.EVENT_SCHEMA}),
    "stream-sample": (balanced_sample, {"events": schemas.EVENT_SCHEMA}),
    "stream-requests": (triage_requests, {"events": schemas.EVENT_SCHEMA}),
    "stream-scoreboard": (scoreboard, {"responses": schemas.RESPONSE_SCHEMA}),
    "stream-outcomes": (
        request_outcomes,
        {"requests": schemas.REQUEST_SCHEMA, "responses": schemas.RESPONSE_SCHEMA},
    ),
    "stream-transcripts": (chat_transcripts, {"messages": schemas.CHAT_MESSAGE_SCHEMA}),
}

# CLI options added to a streaming command when its ``start`` has a parameter of the same name.
STREAM_OPTIONS = {
    "every": {
        "help": "batch interval, such as '1 minute'; without it, catch up and stop"
    },
    "forget_after": {"help": "how long to remember an event's id, such as '30 days'"},
    "model": {"help": "the served model to address"},
    "per_class": {"type": int, "help": "events to keep per class"},
    "examples": {
        "required": True,
        "help": "Parquet table of the example lines to score against",
    },
}

# Input errors with self-explanatory messages, logged without a traceback.
USER_ERRORS = (
    UnusableExport,
    dataset.IncompleteDataset,
    balanced_sample.QuotaRaised,
    FileNotFoundError,
)


def build_dataset(spark: SparkSession, args: Namespace) -> None:
    """Build the balanced train, validation and test files and their reports from raw events."""
    config = dataset.Recipe(
        args.target_per_class,
        args.train_files,
        args.eval_files,
        args.id_column,
        args.by_content,
    )
    result = dataset.build_dataset(spark, args.input, args.output, args.reports, config)
    result.split_counts().orderBy("split", schemas.LABEL).show()


def audit_dataset(spark: SparkSession, args: Namespace) -> None:
    """Reconcile a build's reports against the contents of its split files."""
    dataset.audit_dataset(spark, args.dataset, args.reports).orderBy(
        schemas.LABEL
    ).show()


def index_dataset(spark: SparkSession, args: Namespace) -> None:
    """Write a dataset to a data directory's example_lines table for use by the run command."""
    dataset.index_dataset(spark, args.dataset, args.data_dir)


def figure_data(spark: SparkSession, args: Namespace) -> None:
    """Write the data for the four bar charts in a build's reports."""
    run_reports.write_run_figures(spark, args.reports, args.output)


def land_uploads(spark: SparkSession, args: Namespace) -> None:
    """Ingest a directory of CSV event exports as raw Parquet events."""
    ingest.ingest_upload_folder(spark, args.input, args.output, args.quarantine)


def land_export(spark: SparkSession, args: Namespace) -> None:
    """Ingest one CSV event export of any size into the raw Parquet events directory."""
    ingest.land_export(spark, args.input, args.raw)


def verify_dataset(spark: SparkSession, args: Namespace) -> None:
    """Validate every file in a dataset's split directories."""
    lines_df = examples.parse_lines(examples.read_split_folders(spark, args.dataset))
    deliveries.check_files(lines_df, args.output).orderBy(
        "ok", "split", "file_name"
    ).show()


def subsets(spark: SparkSession, args: Namespace) -> None:
    """Write fixed-size dataset subsets for the small and large training runs."""
    dataset_df = dataset.read_dataset(spark, args.dataset, schemas.TRAINING_SPLITS)
    subset_specs = training_data.SMALL_RUN + training_data.LARGE_RUN
    training_data.write_training_subsets(dataset_df, subset_specs, args.output)


def training_texts(spark: SparkSession, args: Namespace) -> None:
    """Format the train and validation files as fine-tuning text."""
    lines_df = _read_lines_with_ids(spark, train=args.train, validation=args.validation)
    training_data.write_training_texts(examples.parse_lines(lines_df), args.output)


def training_batches(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the train and validation files into padded batches for one epoch."""
    lines_df = _read_lines_with_ids(spark, train=args.train, validation=args.validation)
    vocabulary = read_vocabulary(spark.read.parquet(args.vocabulary))
    training_data.write_batches(lines_df, vocabulary, args.output, args.seed)


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Score logged model responses against the corresponding test file."""
    lines_df = examples.parse_lines(_read_lines_with_ids(spark, test=args.test_file))
    scorecard_df = evaluation.evaluate(
        spark.read.parquet(args.responses), lines_df, args.output
    )
    scorecard_df.orderBy("model").show()


def prompt_test(spark: SparkSession, args: Namespace) -> None:
    """Write numbered prompts from a random sample of test examples or user-supplied prompts."""
    if args.prompts:
        prompts_df = read_typed_prompts(spark, args.prompts)
        prompting.write_typed_prompt_test(prompts_df, ["place"], args.output)
    else:
        lines_df = _read_lines_with_ids(spark, test=args.test_file)
        prompting.write_prompt_test(
            examples.examples_in(lines_df), args.output, args.num_examples
        )


def load_days(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the instruction example table's partitions for the days present in the input."""
    daily_examples.load_days(read_event_files(spark, args.input), args.table)


def merge_responses(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of logged responses into the table of latest responses."""
    response_store.merge_responses(spark.read.parquet(args.input), args.table)


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job until it terminates."""
    job, input_schemas = STREAMS[args.command]
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    job_kwargs = {
        name: provided_args[name] for name in STREAM_OPTIONS if name in provided_args
    }
    for name, schema in input_schemas.items():
        job_kwargs[name] = read_parquet_stream(
            spark, provided_args[name], schema, args.max_files_per_batch
        )
    if "examples" in job_kwargs:
        job_kwargs["examples"] = examples.examples_in(spark.read.parquet(args.examples))
    job.start(job_dir=args.job_dir, **job_kwargs).awaitTermination()


def run_table_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a directory of named Parquet tables."""
    job_kwargs = {"output": args.output} if "output" in args else {}
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.result:
        write_table(result_df, args.result)
    else:
        result_df.show()


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``plans`` functions taking ``(spark, data_dir)``, with or without ``output``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            param_names = [
                p for p in inspect.signature(function).parameters if p != "output"
            ]
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and param_names == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="triage-prep", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *paths: str, help_source: object = None
    ):
        summary = _get_help_summary(help_source or action)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        return subparser

    dataset_parser = add_command("build-dataset", build_dataset, "output", "reports")
    defaults = dataset.Recipe()
    dataset_parser.add_argument(
        "--input", required=True, nargs="+", metavar="PATH", help="Parquet trees"
    )
    dataset_parser.add_argument(
        "--target-per-class", type=_positive, default=defaults.target_per_class
    )
    dataset_parser.add_argument(
        "--train-files", type=_positive, default=defaults.train_files
    )
    dataset_parser.add_argument(
        "--eval-files", type=_positive, default=defaults.eval_files
    )
    dataset_parser.add_argument(
        "--id-column", help="a never-null column that only copies of a row share"
    )
    dataset_parser.add_argument(
        "--by-content", action="store_true", help="keep equal events in one split"
    )

    add_command("audit-dataset", audit_dataset, "dataset", "reports")
    add_command("index-dataset", index_dataset, "dataset", "data-dir")
    add_command("figure-data", figure_data, "reports", "output")
    add_command("land-uploads", land_uploads, "input", "output", "quarantine")
    add_command("land-export", land_export, "input", "raw")
    add_command("verify-dataset", verify_dataset, "dataset", "output")
    add_command("subsets", subsets, "dataset", "output")
    add_command("training-texts", training_texts, "train", "validation", "output")
    batch_path_options = "train", "validation", "vocabulary", "output"
    batch_parser = add_command(
        "training-batches", training_batches, *batch_path_options
    )
    batch_parser.add_argument("--seed", type=int, default=training_data.EPOCH_SEED)
    add_command("evaluate", evaluate, "responses", "test-file", "output")
    prompt_parser = add_command("prompt-test", prompt_test, "output")
    source_group = prompt_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--test-file", metavar="PATH", help="examples to draw from"
    )
    source_group.add_argument(
        "--prompts", metavar="PATH", help='JSON lines with a "prompt" each'
    )
    prompt_parser.add_argument(
        "--num-examples", type=_positive, default=prompting.PROMPT_TEST_SIZE
    )
    add_command("load-days", load_days, "input", "table")
    add_command("merge-responses", merge_responses, "input", "table")

    for name, (job, input_schemas) in STREAMS.items():
        stream_parser = add_command(
            name, run_stream, *input_schemas, "job-dir", help_source=job
        )
        stream_parser.add_argument("--max-files-per-batch", type=_positive)
        for option in inspect.signature(job.start).parameters:
            if option in STREAM_OPTIONS:
                stream_parser.add_argument(
                    f"--{option.replace('_', '-')}", **STREAM_OPTIONS[option]
                )

    job_subparsers = add_command("run", run_table_job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_table_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=_get_help_summary(job), description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("--data-dir", required=True, metavar="PATH")
        job_parser.add_argument(
            "--result", metavar="PATH", help="store the result, don't show it"
        )
        if "output" in inspect.signature(job).parameters:
            job_parser.add_argument("--output", required=True, metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("triage_prep").setLevel(logging.INFO)
    try:
        args.action(
            build_session(f"triage-prep {args.command}", dict(args.conf or ())), args
        )
    except USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _read_lines_with_ids(spark: SparkSession, **paths: str) -> DataFrame:
    return examples.with_example_ids(examples.read_line_files(spark, **paths))


def _get_help_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
