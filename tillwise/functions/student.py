"""Student's t distribution as Spark expressions, so that significance tests run in the JVM.

With ``t = sqrt(dof) * tan(angle)`` the density is proportional to ``cos(angle) ** (dof - 1)`` on
``[0, pi/2]``. That is smooth for integer degrees of freedom, so fixed-order Gauss-Legendre quadrature
integrates it to nearly full precision, even in the extreme tails.
"""

from __future__ import annotations

import math

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    atan2,
    exp,
    expr,
    least,
    lit,
    log1p,
    sqrt,
    tan,
    try_divide,
    when,
)

from tillwise.functions.numeric import ColumnOrName, double

NEGLIGIBLE_P = 1e-9
_QUADRATURE_POINTS_SQL = ", ".join(
    f"named_struct('node', {(node + 1) / 2:.17e}, 'weight', {weight / 2:.17e})"
    for node, weight in zip(*leggauss(32))
)
_INTEGRATION_RANGE = (
    10.0  # standard deviations beyond which the probability mass is negligible
)
_NEWTON_STEPS = 16


def _density(angle: Column, dof: Column) -> Column:
    return exp((1 - dof) / 2 * log1p(F.pow(tan(angle), 2)))


def _tail_mass(angle: Column, dof: Column) -> Column:
    width = least(math.pi / 2 - angle, try_divide(lit(_INTEGRATION_RANGE), sqrt(dof)))
    return width * aggregate(
        expr(f"array({_QUADRATURE_POINTS_SQL})"),
        lit(0.0),
        lambda acc, point: acc
        + point["weight"] * _density(angle + width * point["node"], dof),
    )


def two_sided_p(
    estimate: ColumnOrName, std_error: ColumnOrName, dof: ColumnOrName
) -> Column:
    """Return the two-sided p-value of a t-test against zero. Values below ``NEGLIGIBLE_P`` become 0."""
    dof = double(dof)
    angle = atan2(F.abs(double(estimate)), double(std_error) * sqrt(dof))
    p_value = try_divide(_tail_mass(angle, dof), _tail_mass(lit(0.0), dof))
    return when(dof >= 1, when(p_value < NEGLIGIBLE_P, 0.0).otherwise(p_value))


def critical_t(dof: ColumnOrName, confidence: float = 0.95) -> Column:
    """Return the two-sided critical t value: the half-width of the confidence interval in standard errors."""
    dof = double(dof)
    # The tail mass is convex, so Newton's method converges from zero without overshooting the root.
    angle = aggregate(
        array_repeat((1 - confidence) * _tail_mass(lit(0.0), dof), _NEWTON_STEPS),
        lit(0.0),
        lambda guess, target: guess
        + try_divide(_tail_mass(guess, dof) - target, _density(guess, dof)),
    )
    return when(dof >= 1, sqrt(dof) * tan(angle))
