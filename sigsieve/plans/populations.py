"""Jobs that track genetic searches whose members run as separate jobs and report through logs and results files.

Logs are read from the `log_lines` table in the data directory, or from the text files under `logs_dir` if it is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sigsieve.config import SEED
from sigsieve.operators import fitness, genetics
from sigsieve.operators.genetics import GENERATION_KEY, MEMBER_KEY
from sigsieve.operators.ordering import counter_sections
from sigsieve.runtime import checkpoint_dataframe, run_concurrently, resolve_output_dir
from sigsieve.sources.commits import CommitLog, KeyedTable
from sigsieve.sources.logs import read_lines
from sigsieve.sources.population import Population
from sigsieve.sources.tables import read_table

_TESTED_MEMBERS_SCHEMA = "member_id bigint, search_id bigint, results_path string, min_p_value double, n_masses int, fitness double"


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_members")


def parse_result_lines(
    spark: SparkSession, data_dir: str, logs_dir: str | None = None
) -> DataFrame:
    """Parse the text lines of all results files into typed p-values and significances."""
    values = fitness.with_reported_values(
        fitness.filter_results_lines(read_lines(spark, data_dir, logs_dir))
    )
    return (
        values.filter("metric IS NOT NULL")
        .select("file_path", "line_no", "metric", "mass", "value")
        .distinct()
    )


def collect_fitness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logs_dir: str | None = None,
) -> DataFrame:
    """Look up each member's results file from its log, and upsert its fitness into the fitness table.

    Members that have no result yet are written to `unfinished_members` in the same output directory.
    """
    members = _read_members(spark, data_dir)
    lines = read_lines(spark, data_dir, logs_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    fitness_table = KeyedTable(
        spark, f"{output_dir}/fitness", _TESTED_MEMBERS_SCHEMA, ["member_id"]
    )
    unfinished = fitness.find_unmatched_members_and_logs(members, lines).filter(
        col("member_id").isNotNull()
    )
    run_concurrently(
        spark,
        lambda: fitness_table.upsert_changed(
            fitness.get_evaluated_members(members, lines)
        ),
        lambda: CommitLog(spark, f"{output_dir}/unfinished_members").append(
            unfinished, snapshot=True
        ),
    )
    return fitness_table.read()


def unfinished_members(
    spark: SparkSession, data_dir: str, logs_dir: str | None = None
) -> DataFrame:
    """List the members that need a rerun, with the reason, and the logs that match no member."""
    return fitness.find_unmatched_members_and_logs(
        _read_members(spark, data_dir), read_lines(spark, data_dir, logs_dir)
    )


def generation_top_members(
    spark: SparkSession, data_dir: str, logs_dir: str | None = None, n_places: int = 3
) -> DataFrame:
    """Return the top members by fitness for each search and generation, with their hyperparameters."""
    evaluated = fitness.get_evaluated_members(
        _read_members(spark, data_dir), read_lines(spark, data_dir, logs_dir)
    )
    return genetics.top_members(checkpoint_dataframe(evaluated), n_places)


def parent_selection_intervals(
    spark: SparkSession, data_dir: str, logs_dir: str | None = None
) -> DataFrame:
    """Compute each member's cumulative fitness interval and parent selection probability within its generation."""
    members = _read_members(spark, data_dir)
    evaluated = fitness.get_evaluated_members(
        members, read_lines(spark, data_dir, logs_dir)
    )
    intervals = genetics.with_selection_intervals(
        evaluated, counter_sections(members, "member_no")
    )
    return intervals.select(*MEMBER_KEY, "fitness", "range_from", "range_to", "chance")


def resume_search_pool(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Backfill each search's first generation with random members, in a stored copy of the population."""
    population = Population(spark, resolve_output_dir(spark, output_dir))
    population.add(_read_members(spark, data_dir))
    stored_members = population.members()
    first_generation = genetics.complete_founders(stored_members, seed=seed)
    population.add(first_generation.filter(col("status") == "new"))
    return first_generation.drop("generation")


def breed_next_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    logs_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Breed each search's next generation from its latest one, and add it to a stored copy of the population."""
    members = _read_members(spark, data_dir)
    latest_members = members.join(
        genetics.latest_generations(members), GENERATION_KEY, "left_semi"
    )
    parents = fitness.get_evaluated_members(
        latest_members, read_lines(spark, data_dir, logs_dir)
    )
    intervals = genetics.with_selection_intervals(
        parents, counter_sections(members, "member_no")
    )
    children = checkpoint_dataframe(genetics.breed(intervals, seed=seed))
    Population(spark, resolve_output_dir(spark, output_dir)).add(
        members.unionByName(children, allowMissingColumns=True)
    )
    return children
