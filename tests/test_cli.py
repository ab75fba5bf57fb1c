import pytest

from sigsieve.cli import JOBS, main
from tests.helpers import read_records


def test_runs_job_with_config_file_and_region(spark, tiny, tmp_path):
    (tmp_path / "config.json").write_text(
        '{"features": ["m_t", "m_bb"], "scale_inputs": false}'
    )
    options = [
        "--config",
        str(tmp_path / "config.json"),
        "--region",
        "SR_high",
        "--result",
        str(tmp_path / "result"),
    ]
    assert (
        main(
            [
                "prepare_dataset",
                "--data-dir",
                tiny,
                "--output-dir",
                str(tmp_path / "out"),
                *options,
            ],
            spark,
        )
        == 0
    )
    features = [row["features"] for row in read_records(tmp_path / "result")]
    assert features and all(
        m_t >= 170 and abs(m_bb - 122) <= 20 for m_t, m_bb in features
    )


def test_user_error_prints_one_line_and_returns_exit_code_2(spark, tiny, capsys):
    assert (
        main(
            ["signal_mass_selection", "--data-dir", tiny, "--condition", "m3 > 0"],
            spark,
        )
        == 2
    )
    assert capsys.readouterr().err == "sigsieve: unknown name 'm3'\n"


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
