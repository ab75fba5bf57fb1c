from pathlib import Path

import pytest
from sigsieve.plans import populations, score_reports
from sigsieve.sources.commits import CommitLog
from sigsieve.sources.tables import read_table
from tests import awkward
from tests.helpers import assert_rows_equal, make_data_dir


def make_data_dir_with_results(tmp_path, base_dir, members, significances):
    """Create a data directory in which each member has a result with the given significance at mass 1.

    Members whose significance is None get no log.
    """
    lines_by_path = {}
    for member, significance in zip(members, significances):
        if significance is not None:
            lines_by_path[member["log_path"]] = [
                f"Done, output saved to {member['member_id']}"
            ]
            lines_by_path[f"{member['member_id']}/results.txt"] = [
                f"Cumulative significance  C1N2_Wh_1_0: {significance}"
            ]
    return make_data_dir(
        tmp_path,
        base_dir,
        search_members=members,
        log_lines=awkward.make_log_lines(lines_by_path),
    )


def test_collect_fitness_is_idempotent_and_upserts_changes(spark, tiny, tmp_path, out):
    first_dir = make_data_dir_with_results(
        tmp_path / "first",
        tiny,
        [awkward.make_member(0), awkward.make_member(1), awkward.make_member(5)],
        [1, 2, None],
    )
    rows = populations.collect_fitness(spark, first_dir, out).collect()
    assert sorted(
        populations.collect_fitness(spark, first_dir, out).collect()
    ) == sorted(rows)
    assert CommitLog(spark, f"{out}/fitness").read_latest("member_id bigint").isEmpty()
    assert_rows_equal(
        CommitLog(spark, f"{out}/unfinished_members").read(
            "member_id bigint, reason string"
        ),
        [(5, "no_log")],
    )

    second_dir = make_data_dir_with_results(
        tmp_path / "second",
        tiny,
        [awkward.make_member(1), awkward.make_member(2)],
        [7, 3],
    )
    merged_df = populations.collect_fitness(spark, second_dir, out)
    assert_rows_equal(
        merged_df.select("member_id", "fitness"), [(0, 1.0), (1, 7.0), (2, 3.0)]
    )


def test_collect_fitness_reads_logs_from_text_files(spark, tiny, tmp_path):
    logs_dir = tmp_path / "my logs+é"
    (logs_dir / "run 1").mkdir(parents=True)
    (logs_dir / "0.out").write_text(
        f"starting\r\nDone, output saved to {logs_dir}/run 1\r\n"
    )
    (logs_dir / "run 1/results.txt").write_text(
        "significance Wh_300_0: 5\nPValue signal KS: 0.5\nsignificance Wh_300_0: 2"
    )
    data_dir = make_data_dir(
        tmp_path / "data",
        tiny,
        search_members=[awkward.make_member(0, log_path=f"{logs_dir}/0.out")],
    )
    fitness_df = populations.collect_fitness(spark, data_dir, logs_dir=str(logs_dir))
    assert_rows_equal(
        fitness_df, [(0, 1, f"{logs_dir}/run 1/results.txt", 0.5, 1, 600.0)]
    )


def read_result_lines(out, run_name):
    part_files = Path(out, f"results/run_name={run_name}").glob("*.txt")
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_fitness_from_scores_matches_ks_tests_and_significances(
    spark, small, tmp_path, out
):
    ks_tests = score_reports.binned_ks_test(
        spark, small, str(tmp_path / "by step")
    ).collect()
    significances = score_reports.cumulative_significance(
        spark, small, str(tmp_path / "by step")
    ).collect()
    expected = []
    for run in {row.run_name for row in ks_tests}:
        min_p_value = min(
            (
                row.p_value
                for row in ks_tests
                if row.run_name == run and row.p_value is not None
            ),
            default=None,
        )
        rows_with_mass = [
            row
            for row in sorted(significances)
            if row.run_name == run and "Wh_" in row.sample_name
        ]
        z_by_mass = {
            float(row.sample_name.split("_")[2]): row.z_scaled for row in rows_with_mass
        }
        is_overtrained = min_p_value is not None and min_p_value < 0.2
        expected.append(
            (
                run,
                min_p_value,
                len(z_by_mass),
                (
                    0.0
                    if is_overtrained
                    else sum((m * z for m, z in z_by_mass.items()), 0.0)
                ),
            )
        )
    assert_rows_equal(score_reports.fitness_from_scores(spark, small, out), expected)
    for run, *_ in expected:
        assert (
            len(read_result_lines(out, run))
            == len(read_result_lines(tmp_path / "by step", run))
            > 0
        )
        assert read_result_lines(out, run)[0].startswith("PValue background KS: ")
