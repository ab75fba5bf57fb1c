"""Parse the metadata encoded in sample names and run directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, split_part, when

TRUTH_MARKER = "Truth"


def _parse_mass(sample_name: Column, part_num: int) -> Column:
    part = split_part(sample_name, lit("_"), lit(part_num))
    return when(part.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), part.try_cast("double"))


def parse_sample_masses(sample_name: Column) -> dict[str, Column]:
    """`m1`, `m2` and their difference `dm` for a name like C1N2_Wh_300.0_150.0. `dm` is null unless both are there."""
    m1 = _parse_mass(sample_name, 3)
    m2 = _parse_mass(sample_name, 4)
    return {"m1": m1, "m2": m2, "dm": m1 - m2}


def sample_level(sample_name: Column) -> Column:
    return when(sample_name.contains(TRUTH_MARKER), "truth").otherwise("reco")


def to_reco_sample_name(sample_name: Column) -> Column:
    """Convert a truth-level sample name to the corresponding reconstructed sample name."""
    return replace(sample_name, lit(TRUTH_MARKER), lit(""))


def score_prefix(run_dir: str, kind: str) -> str:
    """Return the prefix of a model's score columns, derived from the run directory name to make it unique."""
    prefix = run_dir.removesuffix("/").rpartition("/")[2].replace(":", "_")
    return "NN_" + prefix.replace(".", "_") if kind == "net" else prefix
