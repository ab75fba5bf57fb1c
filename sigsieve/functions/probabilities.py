"""Expressions on class labels and arrays of class probabilities. Label 0 is the signal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    get,
    greatest,
    least,
    lit,
    log,
    when,
)

BINARY_CATEGORIES = ("signal", "background")
MIN_PROBABILITY = 1e-16


def side(label: Column) -> Column:
    return when(label == 0, "signal").otherwise("background")


def signal_score(probs: Column) -> Column:
    return get(probs, 0).cast("double")


def label_to_class(label: Column, n_classes: Column | int) -> Column:
    """Map a label to its class index in a model with `n_classes`. Binary models merge all backgrounds into one."""
    return least(label, lit(n_classes) - 1)


def argmax_label(probs: Column) -> Column:
    """Return the label with the highest probability, breaking ties by the lowest label."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def negative_log_prob(probability: Column) -> Column:
    """Return -ln(p), clipping p at `MIN_PROBABILITY` to keep the result finite."""
    return -log(greatest(probability.cast("double"), lit(MIN_PROBABILITY)))


def cross_entropy(probs: Column, label: Column) -> Column:
    return negative_log_prob(get(probs, label))
