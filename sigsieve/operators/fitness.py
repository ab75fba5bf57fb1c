"""Format and parse results files, and compute fitness from them for the genetic search.

Text input has one row per line, with `file_path`, `line_no` and `line_text`; rows may be unordered or duplicated. The
done line in a member's log names its results file, which holds KS p-values and one significance per signal mass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    format_string,
    lit,
    row_number,
    struct,
    when,
)

from sigsieve.functions import text
from sigsieve.functions.numeric import deterministic_sum
from sigsieve.operators.score_shapes import score_ks_tests
from sigsieve.operators.significance import cumulative_significances
from sigsieve.runtime import checkpoint_dataframe

# A run with a KS p-value below this threshold is considered overtrained and gets zero fitness.
OVERTRAINING_P_VALUE = 0.2


def format_p_value_lines(ks_tests: DataFrame) -> DataFrame:
    """Format the first two lines of each run's results file. A null p-value is written as 'nan'."""
    value = coalesce(col("p_value").cast("string"), lit("nan"))
    return ks_tests.select(
        "run_name",
        when(col("side") == "background", 1).otherwise(2).alias("line_no"),
        format_string(text.P_VALUE_LINE_FORMAT, "side", value).alias("line_text"),
    )


def format_significance_lines(significances: DataFrame) -> DataFrame:
    """Format the lines that follow the p-values: one per signal sample, ordered by sample name."""
    return significances.select(
        "run_name",
        (
            row_number().over(Window.partitionBy("run_name").orderBy("sample_name")) + 2
        ).alias("line_no"),
        format_string(
            text.SIGNIFICANCE_LINE_FORMAT, "sample_name", col("z_scaled").cast("string")
        ).alias("line_text"),
    )


def format_profile_results(profile: DataFrame) -> DataFrame:
    """Format the complete results file for each run in a score profile."""
    profile = checkpoint_dataframe(profile)
    return format_p_value_lines(score_ks_tests(profile)).unionByName(
        format_significance_lines(cumulative_significances(profile))
    )


def filter_results_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("file_path").endswith("/" + text.RESULTS_FILE))


def with_reported_values(lines: DataFrame) -> DataFrame:
    """Parse `metric` ('p_value' or 'significance'), `mass` and `value` from each line; all null if parsing fails."""
    line, metric, mass, value = map(col, ("line_text", "metric", "mass", "value"))
    is_p_value = metric == "p_value"
    is_significance = metric == "significance"
    is_complete = value.isNotNull() & (is_p_value | mass.isNotNull())
    return (
        lines.withColumn("metric", text.extract_metric_name(line))
        .withColumn("mass", when(is_significance, text.extract_signal_mass(line)))
        .withColumn(
            "value",
            when(is_p_value, text.extract_last_word(line)).when(
                is_significance, text.extract_after_colon(line)
            ),
        )
        .withColumns(
            {"mass": text.parse_decimal(mass), "value": text.parse_decimal(value)}
        )
        .withColumns(
            {name: when(is_complete, col(name)) for name in ("metric", "mass", "value")}
        )
    )


def compute_fitness(lines: DataFrame, key: str) -> DataFrame:
    """Compute `min_p_value`, `n_masses` and `fitness` for each results file, identified by `key`.

    Fitness is 0 if the run is overtrained, and otherwise the sum of mass * significance, which favours sensitivity at
    high masses. If a mass appears on several lines, the last one is used.
    """
    per_mass = (
        with_reported_values(lines)
        .groupBy(key, "mass")
        .agg(
            expr("min(IF(metric = 'p_value', value, NULL)) AS p_value"),
            expr("max_by(value, line_no) AS significance"),
        )
    )
    weighted_sum = coalesce(
        deterministic_sum(col("mass") * col("significance")), lit(0.0)
    )
    return per_mass.groupBy(key).agg(
        F.min("p_value").alias("min_p_value"),
        count("mass").cast("int").alias("n_masses"),
        when(F.min("p_value") < OVERTRAINING_P_VALUE, 0.0)
        .otherwise(weighted_sum)
        .alias("fitness"),
    )


def extract_results_paths(lines: DataFrame) -> DataFrame:
    """Return each file as `log_path`, with the `results_path` from its first done line, or null if there is none."""
    results_path = text.extract_results_path(col("line_text"))
    first_match = F.min(
        when(results_path.isNotNull(), struct("line_no", results_path.alias("path")))
    )
    return lines.groupBy(col("file_path").alias("log_path")).agg(
        first_match["path"].alias("results_path")
    )


def filter_done_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_text").contains(text.DONE_MESSAGE))


def compute_results_fitness(lines: DataFrame) -> DataFrame:
    return compute_fitness(filter_results_lines(lines), "file_path").withColumnRenamed(
        "file_path", "results_path"
    )


def get_evaluated_members(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the members that have a results file, with `results_path`, `min_p_value`, `n_masses` and `fitness`."""
    return members.join(
        extract_results_paths(filter_done_lines(lines)), "log_path"
    ).join(compute_results_fitness(lines), "results_path")


def find_unmatched_members_and_logs(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Return members without a result and logs without a member, each with a `reason`."""
    logs = extract_results_paths(lines).withColumn("has_log", lit(True))
    results = filter_results_lines(lines).select("file_path").distinct()
    # Members without a done line would all have a null join key; fall back to their log path to avoid skew.
    join_key = coalesce("results_path", concat("log_path", lit("/")))
    reason = (
        when(
            col("member_id").isNull(),
            when(col("log_path").endswith(text.LOG_SUFFIX), "no_member"),
        )
        .when(col("has_log").isNull(), "no_log")
        .when(col("results_path").isNull(), "not_done")
        .when(col("file_path").isNull(), "no_results")
    )
    return (
        members.select("member_id", "log_path")
        .join(logs, "log_path", "full")
        .join(results, join_key == col("file_path"), "left")
        .select("log_path", "member_id", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )
