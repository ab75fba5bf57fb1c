"""Azimuthal angles between the missing momentum and jets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

# Sentinel for a missing jet, and the magnitude above which an angle is treated as that sentinel.
MISSING_ANGLE = -99.0
MAX_ANGLE = 4.0


def to_signed_angle(phi: Column) -> Column:
    """Convert an angle from [0, 2*pi) to (-pi, pi]."""
    return when(phi > math.pi, phi - 2 * math.pi).otherwise(phi)


def delta_phi(phi_met: Column, phi_jet: Column) -> Column:
    """Return the signed missing-momentum angle minus the jet angle. The difference is not wrapped."""
    return when(F.abs(phi_jet) > MAX_ANGLE, MISSING_ANGLE).otherwise(
        to_signed_angle(phi_met) - phi_jet
    )


def match_angle_by_pt(pt: Column, jets: Sequence[tuple[Column, Column]]) -> Column:
    """Return the angle of the last (momentum, angle) pair whose momentum is positive and equals `pt`."""
    angle = lit(MISSING_ANGLE)
    for jet_pt, jet_phi in jets:
        angle = when((jet_pt == pt) & (pt > 0), jet_phi).otherwise(angle)
    return angle
