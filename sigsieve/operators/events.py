"""Transform raw collisions and stored scores into labelled, weighted events."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    sqrt,
    when,
)

from sigsieve.config import DEFAULT_CONFIG, LUMINOSITY, Config
from sigsieve.functions.angles import delta_phi, match_angle_by_pt
from sigsieve.functions.numeric import (
    all_finite,
    elements,
    finite_or_null,
    multiply_terms,
    quoted,
    codegen_barrier,
)
from sigsieve.operators.splitting import configured_split

DELTA_PHI_COLUMNS = tuple(
    f"new_phi{jet}_2ls" for jet in ("b1", "b2", "j1", "j2", "j3", "j4")
)


class Sample(NamedTuple):
    name: str
    nominal_tree: str
    label: int | None


def _group_names_by(samples: Sequence[Sample], field: str) -> dict[object, list[str]]:
    names = defaultdict(list)
    for sample in samples:
        names[getattr(sample, field)].append(sample.name)
    return names


def is_nominal(samples: Sequence[Sample]) -> Column:
    """Match rows in the nominal tree of one of `samples`. Using a predicate instead of a join allows file pruning."""
    tree_predicates = [
        (col("tree_name") == tree) & col("sample_name").isin(names)
        for tree, names in _group_names_by(samples, "nominal_tree").items()
    ]
    return reduce(operator.or_, tree_predicates, lit(False))


def sample_label(samples: Sequence[Sample]) -> Column:
    cases = [
        when(col("sample_name").isin(names), label)
        for label, names in _group_names_by(samples, "label").items()
    ]
    return coalesce(*cases, lit(None).cast("int"))


def is_selected(
    samples: Sequence[Sample], region: Column, config: Config, all_trees: bool = False
) -> Column:
    """Match the collisions of `samples` that pass `region` and have only finite features and factors.

    Variation trees are excluded unless `all_trees` is set. The entry limit applies to positions in the sample, so
    entries that the region rejects count towards it. With `config.keep_incomplete`, only the factors must be finite.
    """
    predicate = (
        col("sample_name").isin([sample.name for sample in samples])
        if all_trees
        else is_nominal(samples)
    )
    if config.entry_limit is not None:
        predicate &= col("entry_no") < config.entry_limit
    required_cols = (
        config.factors if config.keep_incomplete else config.features + config.factors
    )
    return predicate & region & all_finite(map(quoted, required_cols))


def with_label_weight_split(
    collisions: DataFrame, samples: Sequence[Sample], config: Config
) -> DataFrame:
    """Add the `label`, `weight` (the product of the event's factors) and `split` columns.

    With `config.keep_incomplete`, NaN and infinite feature values are replaced with null.
    """
    if config.keep_incomplete:
        collisions = collisions.withColumns(
            {name: finite_or_null(name) for name in config.features}
        )
    weight = multiply_terms(map(quoted, config.factors))
    return collisions.withColumns(
        {
            "label": sample_label(samples),
            "weight": weight,
            "split": configured_split(config),
        }
    )


def filter_valid_scores(
    scored: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Keep scored events with a valid label and complete, finite `factors` and `probs` arrays, and add `weight`."""
    n_classes = len(config.class_names)
    factors = elements("factors", len(config.factors))
    is_well_formed = expr(
        f"label BETWEEN 0 AND {n_classes - 1} AND size(factors) = {len(factors)} AND size(probs) = {n_classes}"
    )
    is_finite = all_finite(factors + elements("probs", n_classes))
    return scored.filter(is_well_formed & is_finite).withColumn(
        "weight", multiply_terms(factors)
    )


def yields_by_region(
    events: DataFrame, samples: DataFrame, regions: Mapping[str, Column]
) -> DataFrame:
    """Compute the event count, expected yield and its error per sample and region, in one pass over the events."""
    region_names = lit(list(regions)).cast("array<string>")
    passing_events = (
        events.withColumn(
            "verdicts", codegen_barrier(array(*regions.values()).cast("array<boolean>"))
        )
        .select(
            "sample_name",
            "weight",
            posexplode_outer("verdicts").alias("region_no", "passes"),
        )
        .filter("passes")
    )
    placeholders = samples.select(
        "sample_name", posexplode(region_names).alias("region_no", "region_name")
    )
    expected = col("weight") * LUMINOSITY
    return (
        passing_events.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("region_no", "sample_name")
        .agg(
            count("weight").alias("n_events"),
            coalesce(F.sum(expected), lit(0.0)).alias("expected"),
            coalesce(sqrt(F.sum(expected * expected)), lit(0.0)).alias("error"),
        )
        .select(
            region_names[col("region_no")].alias("region_name"),
            "sample_name",
            "n_events",
            "expected",
            "error",
        )
    )


def with_delta_phis(jet_events: DataFrame) -> DataFrame:
    """Append the delta phi between the missing momentum and each of two b-jets and four jets, keeping existing values.

    These files don't store b-jet angles, so each b-jet is matched to a jet by transverse momentum. By this file
    layout's convention, two unmatched b-jets of equal momentum take the angles of the missing momentum and of the
    fourth jet, respectively.
    """
    phi_met, pt_b1, pt_b2 = map(finite_or_null, ("phi_met", "pt_1bjet", "pt_2bjet"))
    jets = [
        (finite_or_null(f"pt_{i}jet"), finite_or_null(f"phi_{i}jet"))
        for i in (1, 2, 3, 4)
    ]
    jet_angles = [phi for _, phi in jets]
    angles = [
        match_angle_by_pt(pt_b1, [(pt_b2, phi_met), *jets]),
        match_angle_by_pt(pt_b2, [(pt_b1, jet_angles[-1]), *jets]),
        *jet_angles,
    ]
    # If only some files in a directory have a column, it is null for rows read from the other files.
    existing_cols = {name.lower(): name for name in jet_events.columns}
    deltas = {}
    for name, angle in zip(DELTA_PHI_COLUMNS, angles):
        derived = codegen_barrier(delta_phi(phi_met, angle).cast("float"))
        deltas[existing_cols.get(name, name)] = (
            coalesce(name, derived) if name in existing_cols else derived
        )
    return jet_events.withColumns(deltas)
