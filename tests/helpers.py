"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from sigsieve.config import WEIGHT_FACTORS, FEATURES
from sigsieve.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_JET_COLUMNS = [
    "phi_met",
    *(f"phi_{k}jet" for k in (1, 2, 3, 4)),
    *(f"pt_{k}jet" for k in ("1b", "2b", 1, 2, 3, 4)),
]
_JET_SCHEMA = "event_id bigint, tree_name string, " + ", ".join(
    f"{name} double" for name in _JET_COLUMNS
)
_TABLE_SCHEMAS = SCHEMAS | {"jet_events": _JET_SCHEMA}


def write_table(
    directory: Path,
    name: str,
    records: Iterable[dict],
    file_name: str | None = None,
    **options,
) -> None:
    """Write records to Parquet with the schema of table `name`; columns missing from a record are null."""
    directory.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        list(records), to_arrow_schema(DataType.fromDDL(_TABLE_SCHEMAS[name]))
    )
    pq.write_table(table, directory / f"{file_name or name}.parquet", **options)


def read_records(path: str | Path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def make_data_dir(directory: Path, base_dir: str, **tables: Iterable[dict]) -> str:
    """Create a data directory with the given tables, symlinking all other tables from `base_dir`."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        write_table(directory, name, records)
    for table_path in Path(base_dir).glob("*.parquet"):
        if table_path.stem not in tables:
            (directory / table_path.name).symlink_to(table_path.resolve())
    return str(directory)


def make_event(row_id: int, **overrides: object) -> dict:
    """Build an event record: by default, a nominal ttbar event of weight 1 that passes the training region cuts."""
    id_fields = {
        "row_id": row_id,
        "file_id": 1,
        "entry_no": row_id,
        "event_number": row_id,
    }
    defaults = dict.fromkeys(FEATURES, 200.0 + row_id) | dict.fromkeys(
        WEIGHT_FACTORS, 1.0
    )
    return (
        id_fields
        | {"sample_name": "ttbar", "tree_name": "Nominal"}
        | defaults
        | overrides
    )


def make_scored_event(
    score: float, label: int = 0, weight: float = 1.0, **overrides: object
) -> dict:
    defaults = {
        "event_id": 0,
        "run_name": "run",
        "sample_name": "sample",
        "split": "test",
        "batch_no": 0,
        "label": label,
    }
    return (
        defaults
        | {"factors": [weight] + [1.0] * 10, "probs": [score] + [(1 - score) / 4] * 4}
        | overrides
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key with exact values before floats, so rounding differences can't reorder rows that have a key."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float | None)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative `tolerance`."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            list(actual_row), list(expected_row), tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(query, data_dir)
    schemas = [
        [(f.name, getattr(f.type, "value_type", f.type)) for f in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_rows_equal(
        (row.values() for row in actual.to_pylist()),
        (row.values() for row in expected.to_pylist()),
    )


def pairwise_auc(is_positive: Sequence[bool], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by brute force, comparing every positive with every negative."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    positives = scores[is_positive, None]
    negatives = scores[None, ~is_positive]
    if not (positives.size and negatives.size):
        return None
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def compute_test_aucs(rows: Iterable) -> list[float]:
    """Compute the per-class ROC AUC on the test split. Rows must have `split`, `label` and `probs`."""
    test_rows = [row for row in rows if row.split == "test"]
    labels = np.array([row.label for row in test_rows])
    probs = np.array([row.probs for row in test_rows])
    assert np.allclose(probs.sum(axis=1), 1)
    return [
        pairwise_auc(labels == class_index, scores)
        for class_index, scores in enumerate(probs.T)
    ]


def assert_separates_classes(rows: Iterable) -> None:
    aucs = compute_test_aucs(rows)
    assert aucs[0] >= 0.85 and np.mean(aucs) >= 0.78, aucs


def compute_fitness(results_text: str) -> float:
    """Compute fitness from the text of a results file: the sum of mass times significance, or 0 if overtrained."""
    if any(
        float(p_value) < 0.2 for p_value in re.findall(r"PValue.*: (.*)", results_text)
    ):
        return 0.0
    return sum(
        float(mass) * float(z)
        for mass, z in dict(re.findall(r"Wh_([\d.]+)_.*: (.*)", results_text)).items()
    )


def get_single_run_dir(output_dir: str, kind: str = "runs") -> Path:
    (run_dir,) = Path(output_dir, kind).glob("*/*")
    return run_dir
