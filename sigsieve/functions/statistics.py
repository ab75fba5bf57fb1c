"""Expected significance and the tail probabilities of test statistics, as native expressions on named columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from sigsieve.functions.numeric import quoted

# What stands in for a background yield or error of exactly 0.
EMPTY_BACKGROUND = 0.01

# Below the first value the Kolmogorov probability is 1, and from the second it is 0.
KOLMOGOROV_RANGE = (0.2, 6.8116)
_KOLMOGOROV_TERMS = 40

MIN_P_VALUE = 1e-300
_GAMMA_TERMS = 300


def _x_minus_log1p_sql(x: str, one_plus_x: str) -> str:
    """SQL for x - ln(1 + x), by its power series where the two would cancel."""
    series = " + ".join(f"pow(-({x}), {power}) / {power}" for power in range(7, 1, -1))
    return f"IF(abs({x}) < 2e-3, {series}, {x} - ln({one_plus_x}))"


def expected_significance(
    signal: str, background: str, background_error: str
) -> Column:
    """Median discovery significance of s signal events over b ± σ background events; 0 where it is undefined.

    The usual form, Z² = 2((s+b)·ln(1 + sb/(b²+(s+b)σ²)) - (b²/σ²)·ln(1 + σ²s/(b(b+σ²)))), subtracts two nearly equal
    numbers whenever s is small or σ large. With n = s+b, m = b²/σ², d = sb/(b+σ²) and g(x) = x - ln(1+x), it equals
    2(n·g(-d/n) + m·g(d/m)), in which nothing cancels.
    """
    s = quoted(signal)
    b, error = (
        f"IF({x} = 0, {EMPTY_BACKGROUND}D, {x})"
        for x in (quoted(background), quoted(background_error))
    )
    variance = f"({error} * {error})"
    n = f"({s} + {b})"
    observed = _x_minus_log1p_sql(
        f"try_divide(-{s} * {b}, ({b} + {variance}) * {n})",
        f"try_divide({b} * {b} + {n} * {variance}, ({b} + {variance}) * {n})",
    )
    constraint = _x_minus_log1p_sql(
        f"try_divide({s} * {variance}, ({b} + {variance}) * {b})",
        f"try_divide({b} * {b} + {n} * {variance}, ({b} + {variance}) * {b})",
    )
    half_square = f"{n} * {observed} + try_divide({b} * {b}, {variance}) * {constraint}"
    return expr(f"coalesce(nanvl(sqrt(2 * ({half_square})), 0D), 0D)")


def kolmogorov_p_value(statistic: str) -> Column:
    """The chance that the scaled Kolmogorov-Smirnov distance of two samples of one shape exceeds `statistic`."""
    z, (certain, impossible) = quoted(statistic), KOLMOGOROV_RANGE
    return expr(f"""
        CASE WHEN {z} < {certain}D THEN 1D
             WHEN {z} >= {impossible}D THEN 0D
             ELSE 2 * aggregate(sequence({_KOLMOGOROV_TERMS}, 1), 0D, (tail, j) -> exp(-2 * j * j * {z} * {z}) - tail)
        END""")


def chi2_p_value(statistic: str, degrees_of_freedom: str) -> Column:
    """The chance that a chi-square variable exceeds `statistic`, for up to about a thousand degrees of freedom.

    This is the regularised upper incomplete gamma function Q(a, x) at half the arguments: by its power series below
    x = a + 1, and by Legendre's continued fraction above, which keeps its relative precision far into the tail.
    """
    ndf = quoted(degrees_of_freedom)
    a = f"({ndf} / 2D)"
    x = f"({quoted(statistic)} / 2D)"
    log_gamma = f"""aggregate(sequence({ndf}, 1, -2), IF({ndf} % 2 = 1, ln(pi()) / 2, 0D),
                              (total, k) -> total + IF(k > 2, ln(k / 2D - 1), 0D))"""
    leading = f"exp({a} * ln({x}) - {x} - {log_gamma})"
    series = f"aggregate(sequence({_GAMMA_TERMS}, 1), 1D, (tail, k) -> 1 + tail * {x} / ({a} + k))"
    fraction = f"""aggregate(sequence({_GAMMA_TERMS}, 1), 0D,
                             (tail, k) -> k * (k - {a}) / ({x} + 2 * k + 1 - {a} - tail))"""
    p_value = expr(f"""
        CASE WHEN {ndf} < 1 THEN NULL
             WHEN {x} <= 0 THEN 1D
             WHEN {x} < {a} + 1 THEN 1 - {leading} * {series} / {a}
             ELSE {leading} / ({x} + 1 - {a} - {fraction})
        END""")
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
