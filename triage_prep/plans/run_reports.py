"""Report job: read and validate the CSV reports of dataset builds and generate chart data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage_prep.operators.distributions import histogram
from triage_prep.operators.examples import TARGET_PER_CLASS
from triage_prep.operators.joins import join_lookup, compute_size_bytes
from triage_prep.plans.dataset import build_from_table
from triage_prep.schemas import LABEL, REPORT_SCHEMAS
from triage_prep.sinks.files import run_concurrently, write_csv, write_table
from triage_prep.sources.reports import (
    read_run_lines,
    report_lines,
    filter_report_shards,
)
from triage_prep.sources.tables import read_table
from triage_prep.workspace import checkpoint, make_unique_path

BEFORE, AFTER, LENGTHS, SPLIT_COUNTS = REPORT_SCHEMAS


def count_shards(files_df: DataFrame) -> DataFrame:
    """Count the shard files per run for each of the four reports, including zero counts."""
    report_col = F.explode(F.lit(list(REPORT_SCHEMAS))).alias("report")
    expected_df = files_df.select("run_id", report_col, F.lit(0).alias("files"))
    shards_df = filter_report_shards(files_df).select(
        "run_id", "report", F.lit(1).alias("files")
    )
    grouped = expected_df.unionByName(shards_df).groupBy("run_id", "report")
    return grouped.agg(F.sum("files").alias("files"))


def build_bar_chart_data(lines_df: DataFrame) -> DataFrame:
    """Return one row per bar (``category``, ``series``, ``height``) for each run and report."""
    # Aggregate once for all charts. The length histogram doesn't use labels.
    label_col = F.when(F.col("report") != LENGTHS, F.col(LABEL)).alias(LABEL)
    valid_df = lines_df.where(F.col("value").isNotNull())
    counts_df = checkpoint(
        valid_df.groupBy("run_id", "report", "split", label_col, "value").count()
    )
    height_agg = F.sum(F.col("value") * F.col("count")).alias("height")
    chart_keys = ["run_id", "report"]

    def filter_by_report(*reports: str) -> DataFrame:
        return counts_df.where(F.col("report").isin(*reports))

    def select_bar_columns(
        df: DataFrame, category: str, series: Column, height: str
    ) -> DataFrame:
        return df.select(
            *chart_keys,
            F.col(category).cast("string").alias("category"),
            series.alias("series"),
            F.coalesce(height, F.lit(0)).alias("height"),
        )

    distributions_df = (
        filter_by_report(BEFORE, AFTER).groupBy(*chart_keys, LABEL).agg(height_agg)
    )
    histogram_df = histogram(filter_by_report(LENGTHS), "value", by=chart_keys)

    # The grouped bar chart needs a bar for every combination of a run's splits and labels.
    totals_df = (
        filter_by_report(SPLIT_COUNTS)
        .groupBy(*chart_keys, "split", LABEL)
        .agg(height_agg)
    )
    splits_df, labels_df = (
        totals_df.select(*chart_keys, dim).distinct() for dim in ("split", LABEL)
    )
    grid_df = splits_df.join(labels_df, chart_keys).join(
        totals_df, [*chart_keys, "split", LABEL], "left"
    )

    chart_dfs = [
        select_bar_columns(distributions_df, LABEL, F.lit("all"), "height"),
        select_bar_columns(histogram_df, "bin", F.lit("all"), "rows"),
        select_bar_columns(grid_df, "split", F.col(LABEL), "height"),
    ]
    return reduce(DataFrame.unionByName, chart_dfs)


def report_figure_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write chart data for complete runs and a list of missing reports for incomplete runs."""
    output = output or make_unique_path(spark, "figure-data")
    files_df = read_table(spark, data_dir, "report_files")
    missing_df = count_shards(files_df).where(F.col("files") == 0)
    errors_df = checkpoint(
        missing_df.select("run_id", F.col("report").alias("missing_report"))
    )
    failed_runs_df = errors_df.groupBy("run_id").agg(F.count("*").alias("missing"))
    joined_df = join_lookup(
        files_df, failed_runs_df, ["run_id"], "left", compute_size_bytes(errors_df)
    )
    chart_df = build_bar_chart_data(
        report_lines(joined_df.where(F.col("missing").isNull()))
    )
    written_df, _ = run_concurrently(
        spark,
        lambda: write_table(chart_df, f"{output}/figures"),
        lambda: write_csv(errors_df, f"{output}/errors"),
    )
    return written_df


def write_run_figures(
    spark: SparkSession, reports_dir: str, figures_dir: str
) -> DataFrame:
    """Write chart data for one build's four reports. Raise if a report folder has no shards."""
    return write_table(
        build_bar_chart_data(read_run_lines(spark, reports_dir)).drop("run_id"),
        figures_dir,
    )


def dataset_figure_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the dataset from the current export, then write chart data for its reports."""
    output = output or make_unique_path(spark, "dataset-figures")
    build_from_table(spark, data_dir, "security_events", output)
    return write_run_figures(spark, f"{output}/reports", f"{output}/figures")


def check_report_folders(files_df: DataFrame) -> DataFrame:
    """Return shard counts, valid and invalid line counts, and value totals per run and report."""
    aggregations = {
        "good_lines": F.count("value"),
        "bad_lines": F.count_if(F.col("value").isNull()),
        "total": F.sum("value"),
    }
    grouped = report_lines(files_df).groupBy("run_id", "report")
    line_stats_df = grouped.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    summary_df = count_shards(files_df).join(
        line_stats_df, ["run_id", "report"], "left"
    )
    return summary_df.fillna(0, list(aggregations)).withColumn(
        "missing", F.col("files") == 0
    )


def read_report_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, valid lines and invalid lines per run and report, and flag missing reports."""
    return check_report_folders(read_table(spark, data_dir, "report_files"))


def reconcile_label_counts(
    files_df: DataFrame, per_class: int = TARGET_PER_CLASS
) -> DataFrame:
    """Reconcile the three reported counts per run and label, given the ``per_class`` cap."""
    report_by_column = {
        "count_before": BEFORE,
        "count_after": AFTER,
        "split_total": SPLIT_COUNTS,
    }
    lines_df = report_lines(files_df.where(F.col("report") != LENGTHS))
    aggregations = [
        F.sum(F.when(F.col("report") == report, F.col("value")).otherwise(0)).alias(
            name
        )
        for name, report in report_by_column.items()
    ]
    count_after = F.col("count_after")
    return (
        lines_df.where(F.col("value").isNotNull())
        .groupBy("run_id", LABEL)
        .agg(*aggregations)
        .withColumn(
            "balance_ok", count_after == F.least("count_before", F.lit(per_class))
        )
        .withColumn("split_ok", count_after == F.col("split_total"))
    )


def reconcile_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pre-balancing, post-balancing and split counts per run and label."""
    return reconcile_label_counts(read_table(spark, data_dir, "report_files"))


_REPORT_LINES = f"""shards AS (
    FROM report_files WHERE file_name LIKE 'part-%.csv' AND report IN {tuple(REPORT_SCHEMAS)}
), shard_lines AS (
    SELECT run_id, report,
        unnest(list_filter(string_split(content, chr(10)), lambda l: l <> '')[2:]) AS line
    FROM shards
), report_lines AS (
    SELECT run_id, report, fields[-3] AS split, fields[-2] AS label_binary,
        CASE WHEN len(fields) = if(report = 'split_counts', 3, 2)
            AND regexp_full_match(fields[-1], '[0-9]{{1,12}}') THEN fields[-1]::BIGINT END AS value
    FROM (SELECT *, string_split(line, ',') AS fields FROM shard_lines)
)"""

REPORT_FOLDERS_SQL = f"""
WITH {_REPORT_LINES}, folders AS (
    SELECT run_id, unnest({list(REPORT_SCHEMAS)}) AS report
    FROM (SELECT DISTINCT run_id FROM report_files)
)
SELECT run_id, report, coalesce(shard_count, 0) AS files, coalesce(good, 0) AS good_lines,
    coalesce(bad, 0) AS bad_lines, coalesce(summed, 0)::BIGINT AS total,
    shard_count IS NULL AS missing
FROM folders
LEFT JOIN (SELECT run_id, report, count(*) AS shard_count FROM shards GROUP BY ALL)
    USING (run_id, report)
LEFT JOIN (
    SELECT run_id, report, count(value) AS good, count(*) - count(value) AS bad,
        sum(value) AS summed
    FROM report_lines GROUP BY ALL
) USING (run_id, report)
"""

RECONCILED_RUNS_SQL = f"""
WITH {_REPORT_LINES}
SELECT run_id, label_binary,
    sum(if(report = '{BEFORE}', value, 0))::BIGINT AS count_before,
    sum(if(report = '{AFTER}', value, 0))::BIGINT AS count_after,
    sum(if(report = '{SPLIT_COUNTS}', value, 0))::BIGINT AS split_total,
    count_after = least(50000, count_before) AS balance_ok,
    split_total = count_after AS split_ok
FROM report_lines WHERE value IS NOT NULL AND report <> '{LENGTHS}'
GROUP BY run_id, label_binary
"""

FIGURE_DATA_SQL = f"""
WITH {_REPORT_LINES}, good AS (
    FROM report_lines
    WHERE value IS NOT NULL
        AND run_id IN (SELECT run_id FROM shards GROUP BY run_id HAVING count(DISTINCT report) = 4)
), lengths AS (
    SELECT *, min(value) OVER run AS lo, max(value) OVER run AS hi
    FROM good WHERE report = '{LENGTHS}' WINDOW run AS (PARTITION BY run_id)
), splits AS (
    FROM good WHERE report = '{SPLIT_COUNTS}'
), pieces AS (
    SELECT run_id, report, label_binary AS category, 'all' AS series, value AS height
    FROM good WHERE report LIKE 'label%'
    UNION ALL
    SELECT run_id, report, if(lo = hi, 25, least(49, (value - lo) * 50 // (hi - lo)))::VARCHAR,
        'all', 1
    FROM lengths
    UNION ALL
    SELECT run_id, report, unnest(range(50))::VARCHAR, 'all', 0
    FROM (SELECT DISTINCT run_id, report FROM lengths)
    UNION ALL
    SELECT run_id, report, split, label_binary, value FROM splits
    UNION ALL
    SELECT run_id, a.report, a.split, b.label_binary, 0 FROM splits a JOIN splits b USING (run_id)
)
SELECT run_id, report, category, series, sum(height)::BIGINT AS height FROM pieces GROUP BY ALL
"""
