"""The main job: build a class-balanced instruction dataset and reports from raw labelled events.

The first scan counts the usable events by label and length, which gives two of the reports. The
second samples candidates, and shuffles only the keys of the few events that can be selected. The
third fetches the sampled events, and only these are rendered. If an event is heavily duplicated,
one more scan counts its duplicates.

The build is deterministic given the events and the seeds, and every output is overwritten, so an
interrupted build is recovered by rerunning it.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep import filesystem
from triage_prep.functions.answers import parse_answer_class
from triage_prep.functions.hashing import fingerprint, random_long
from triage_prep.operators import cleaning, examples
from triage_prep.operators.length_sample import count_lengths, sample_lengths
from triage_prep.operators.sampling import stratified_sample, resolve_sample_sizes
from triage_prep.operators.tickets import COPY_NO
from triage_prep.schemas import (
    EVENT_COLUMNS,
    EXAMPLE_FIELDS,
    EXAMPLE_SCHEMA,
    LABEL,
    LABELS,
    REPORT_SCHEMAS,
    SPLITS,
)
from triage_prep.sinks import files
from triage_prep.sources.events import (
    UnusableExport,
    cast_events_to_text,
    conform_schema,
    read_event_files,
    read_exports,
    require_columns,
)
from triage_prep.sources.examples import (
    read_split_folders,
    split_folder,
    with_example_ids,
)
from triage_prep.sources.reports import read_report
from triage_prep.sources.tables import create_local_df, read_json_lines, table_path
from triage_prep.workspace import make_unique_path, store_with_aggregates

log = logging.getLogger(__name__)

# Records whether the last build into a folder finished. Spark's readers skip names starting with _.
STATUS_FILE = "_BUILD_STATUS"
WRITING, COMPLETE = b"writing", b"complete"

SAMPLES_FOLDER = "sample_instruction_examples"

_KEY = "event_key"


class IncompleteDataset(RuntimeError):
    """A build into this folder is running or was interrupted, so its files may be inconsistent."""


class UnreliableIdsError(UnusableExport):
    """The sampled keys didn't match exactly one event each."""


@dataclass(frozen=True)
class Recipe:
    """Sampling and output settings for a dataset.

    ``id_column`` names a non-null column whose values are shared only by duplicate rows. With it,
    sampling reads three columns; without it, rows are identified by all sixteen.
    ``split_by_content`` keeps identical events in one split instead of assigning each separately.
    """

    target_per_class: int = examples.TARGET_PER_CLASS
    train_files: int = 8
    eval_files: int = 2
    id_column: str | None = None
    split_by_content: bool = False
    class_seeds: Mapping[str, int] = field(default_factory=examples.CLASS_SEEDS.copy)
    split_seed: int = examples.SPLIT_SEED

    def __post_init__(self) -> None:
        if min(self.target_per_class, self.train_files, self.eval_files) < 1:
            raise ValueError(
                "the target per class and the file counts must be at least 1"
            )


@dataclass(frozen=True)
class Dataset:
    """A sampled dataset: materialised length counts and examples, with their counts per label."""

    length_counts: DataFrame
    examples: DataFrame
    class_sizes: Mapping[str, int]
    # Rows of split, label and count.
    example_counts: Sequence[tuple[str, str, int]]
    recipe: Recipe

    def split_counts(self) -> DataFrame:
        """Return the example count per split and label."""
        return self._report("split_counts", self.example_counts)

    def write_split(self, output_dir: str, split: str) -> None:
        """Write one split's folder, with the classes mixed in a deterministic random order."""
        file_count = (
            self.recipe.train_files if split == "train" else self.recipe.eval_files
        )
        sort_key = random_long("order", self.recipe.split_seed, _KEY, COPY_NO)
        shuffled = (
            self.examples.where(F.col("split") == split)
            .repartition(file_count, sort_key)
            .sortWithinPartitions(sort_key)
        )
        files.write_json_lines(
            shuffled.select(*EXAMPLE_FIELDS), f"{output_dir}/{split}"
        )

    def write_reports(self, reports_dir: str) -> None:
        """Write the four CSV reports and the file of sample examples."""

        def write_counts(name: str, counts: Iterable[Sequence]) -> None:
            report = self._report(name, counts)
            files.write_summary(report, f"{reports_dir}/{name}", report.columns[:-1])

        def write_lengths() -> None:
            lengths = sample_lengths(self.length_counts).hint("rebalance")
            files.write_csv(lengths, f"{reports_dir}/message_lengths_sample")

        def write_samples() -> None:
            samples = examples.showcase(self.examples, _KEY, COPY_NO).select(
                *EXAMPLE_FIELDS, LABEL
            )
            files.write_json_lines(samples, f"{reports_dir}/{SAMPLES_FOLDER}")

        sample_sizes = resolve_sample_sizes(
            self.recipe.target_per_class, self.class_sizes
        )
        # Planning these small jobs takes as long as running them, so plan them concurrently too.
        files.run_concurrently(
            self.examples.sparkSession,
            write_lengths,
            write_samples,
            partial(
                write_counts, "label_distribution_before", self.class_sizes.items()
            ),
            partial(write_counts, "label_distribution_after", sample_sizes.items()),
            partial(write_counts, "split_counts", self.example_counts),
        )

    def _report(self, name: str, rows: Iterable[Sequence]) -> DataFrame:
        schema = ", ".join(map(" ".join, REPORT_SCHEMAS[name].items()))
        return create_local_df(self.examples.sparkSession, rows, schema)


def sample_dataset(exports: Sequence[DataFrame], config: Recipe = Recipe()) -> Dataset:
    """Clean, balance, split and render the events of one or more exports of any column types."""
    if config.id_column and len(exports) > 1:
        raise UnreliableIdsError("several exports number their events independently")
    keyed = reduce(
        DataFrame.unionByName,
        [_with_event_key(export, config.id_column) for export in exports],
    )
    usable = cleaning.filter_usable_events(keyed)

    length_counts, class_sizes = count_lengths(cleaning.with_clean_message(usable))
    log.info("usable events: %s", class_sizes)

    seed = examples.class_seed(config.class_seeds)
    sampled = stratified_sample(
        usable, _KEY, LABEL, class_sizes, config.target_per_class, seed
    )
    split_keys = (
        [examples.content_key(sampled)] if config.split_by_content else [_KEY, COPY_NO]
    )
    with_split = sampled.withColumn(
        "split", examples.assign_split(*split_keys, seed=config.split_seed)
    )
    rendered = examples.with_example_columns(cleaning.with_clean_message(with_split))
    materialised, counts = _materialize_examples(rendered)
    actual_sizes = {
        label: sum(n for _, row_label, n in counts if row_label == label)
        for label in class_sizes
    }
    if actual_sizes != resolve_sample_sizes(config.target_per_class, class_sizes):
        raise UnreliableIdsError(
            "events changed during the build, lack an id or differ under one id"
        )
    return Dataset(length_counts, materialised, class_sizes, counts, config)


def build_dataset(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output_dir: str,
    reports_dir: str,
    config: Recipe = Recipe(),
) -> Dataset:
    """Build a dataset from the Parquet directories ``inputs``, and write its splits and reports.

    Files may differ in their columns and column types. An export without labels or messages is
    rejected before anything is written.
    """
    output_paths = [f"{output_dir}/{split}" for split in SPLITS]
    output_paths += [
        f"{reports_dir}/{report}" for report in (*REPORT_SCHEMAS, SAMPLES_FOLDER)
    ]
    exports = []
    for root in [inputs] if isinstance(inputs, str) else inputs:
        if any(filesystem.paths_overlap(spark, root, path) for path in output_paths):
            raise UnusableExport(
                f"the build would overwrite folders of its input {root}"
            )
        for export in read_exports(spark, root):
            log.info("columns in %s: %s", root, export.dtypes)
            exports.append(export)
    dataset = sample_dataset(exports, config)

    set_status(spark, output_dir, WRITING)
    files.run_concurrently(
        spark,
        *[partial(dataset.write_split, output_dir, split) for split in SPLITS],
        partial(dataset.write_reports, reports_dir),
    )
    set_status(spark, output_dir, COMPLETE)
    return dataset


def set_status(spark: SparkSession, output_dir: str, status: bytes) -> None:
    """Write the status file that tells readers whether the folder holds one complete build."""
    filesystem.write_bytes(spark, f"{output_dir}/{STATUS_FILE}", status)


def require_complete(spark: SparkSession, output_dir: str) -> None:
    """Raise if the last build didn't finish; external datasets have no status file and pass."""
    status_path = f"{output_dir}/{STATUS_FILE}"
    if (
        filesystem.exists(spark, status_path)
        and filesystem.read_bytes(spark, status_path) != COMPLETE
    ):
        raise IncompleteDataset(
            f"the last build into {output_dir} didn't finish; run it again"
        )


def read_examples_file(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read a valid JSON Lines file or folder, adding the split and each output's parsed label."""
    return read_json_lines(spark, path, EXAMPLE_SCHEMA).select(
        F.lit(split).alias("split"),
        parse_answer_class(F.col("output")).alias(LABEL),
        *EXAMPLE_FIELDS,
    )


def read_dataset(
    spark: SparkSession, output_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the examples of a completed build, with their split and label."""
    require_complete(spark, output_dir)
    split_dfs = [
        read_examples_file(spark, split_folder(spark, output_dir, s), s) for s in splits
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def index_dataset(spark: SparkSession, output_dir: str, data_dir: str) -> DataFrame:
    """Write a dataset's lines, with ids, to the table that the example and model jobs read."""
    require_complete(spark, output_dir)
    lines = with_example_ids(read_split_folders(spark, output_dir))
    return files.write_table(lines, table_path(data_dir, "example_lines"))


def audit_dataset(spark: SparkSession, output_dir: str, reports_dir: str) -> DataFrame:
    """Return the reported and actually written counts per label, for reconciliation."""
    count_sources = {
        "count_before": read_report(spark, reports_dir, "label_distribution_before"),
        "count_after": read_report(spark, reports_dir, "label_distribution_after"),
        "split_total": read_report(spark, reports_dir, "split_counts"),
        "examples_written": read_dataset(spark, output_dir).withColumn(
            "count", F.lit(1)
        ),
    }
    count_dfs = [
        df.select(LABEL, F.lit(name).alias("claim"), "count")
        for name, df in count_sources.items()
    ]
    totals = [
        F.sum(F.when(F.col("claim") == name, F.col("count")).otherwise(0)).alias(name)
        for name in count_sources
    ]
    return reduce(DataFrame.unionByName, count_dfs).groupBy(LABEL).agg(*totals)


def _materialize_examples(
    rendered: DataFrame,
) -> tuple[DataFrame, list[tuple[str, str, int]]]:
    """Materialise the examples, and return them with their non-zero counts per split and label."""
    groups = list(product(SPLITS, LABELS))
    materialised, counts = store_with_aggregates(
        rendered.select(_KEY, COPY_NO, "split", LABEL, *EXAMPLE_FIELDS),
        *[
            F.count_if((F.col("split") == split) & (F.col(LABEL) == label))
            for split, label in groups
        ],
    )
    return materialised, [
        (*group, count) for group, count in zip(groups, counts) if count
    ]


def _with_event_key(export: DataFrame, id_column: str | None) -> DataFrame:
    require_columns(export)
    events = conform_schema(export, [id_column] if id_column else [])
    # Fingerprint the columns in their source types, so only sampled events are cast to strings.
    key = (
        F.col(id_column)
        if id_column
        else fingerprint([events.schema[c] for c in EVENT_COLUMNS])
    )
    return cast_events_to_text(events.select(key.alias(_KEY), *EVENT_COLUMNS))


def build_from_table(
    spark: SparkSession, data_dir: str, table: str, output: str
) -> Dataset:
    """Build an export table's default dataset into ``output/dataset`` and ``output/reports``."""
    paths = table_path(data_dir, table), f"{output}/dataset", f"{output}/reports"
    try:
        return build_dataset(spark, *paths, Recipe(id_column="event_id"))
    except UnreliableIdsError as exc:
        log.warning(
            "%s; telling the events of %s apart by their content instead", exc, table
        )
        return build_dataset(spark, *paths)


def build_instruction_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dataset from the current export, and return the examples as they were written."""
    output = output or make_unique_path(spark, "instruction-dataset")
    build_from_table(spark, data_dir, "security_events", output)
    return read_dataset(spark, f"{output}/dataset")


def build_dataset_from_drifted_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dataset from the legacy export, which has missing, extra and retyped columns."""
    output = output or make_unique_path(spark, "drifted-dataset")
    build_from_table(spark, data_dir, "legacy_events", output)
    return read_dataset(spark, f"{output}/dataset")


def preview_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples per split and label that a build would write, without writing them."""
    export = read_event_files(spark, table_path(data_dir, "security_events"))
    usable = cleaning.filter_usable_events(_with_event_key(export, "event_id")).select(
        _KEY, LABEL
    )
    sampled = examples.downsample_classes(usable, _KEY)
    return sampled.groupBy(
        examples.assign_split(_KEY, COPY_NO).alias("split"), LABEL
    ).count()
