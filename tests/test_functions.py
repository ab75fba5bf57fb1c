import csv
import io
import itertools
import math
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import col, transform

from sigsieve.functions import statistics, text
from sigsieve.functions.binning import closed_bin_index, bin_index_with_overflow
from sigsieve.functions.conditions import (
    InvalidCondition,
    parse_mass_condition,
    selection,
)
from sigsieve.functions.names import parse_sample_masses, score_prefix
from sigsieve.functions.numeric import double_literal, deterministic_sum
from sigsieve.sources.tables import create_literal_table
from tests.helpers import INF, NAN


def evaluate(spark, column, rows, schema):
    return [
        row[0]
        for row in create_literal_table(spark, rows, schema).select(column).collect()
    ]


def test_closed_and_overflow_binning_differ_only_at_range_boundaries(spark):
    values = [(x,) for x in (0.0, 0.05, 0.999, 1.0, 1.2, -0.1, 1e300, None)]
    assert evaluate(spark, closed_bin_index(col("x"), 20), values, "x double") == [
        1,
        2,
        20,
        20,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(
        spark, bin_index_with_overflow(col("x"), 20), values, "x double"
    ) == [1, 2, 20, 21, 21, 0, 21, None]


def significance_in_high_precision(s, b, error):
    with localcontext(prec=120):
        s, b, variance = Decimal(s), Decimal(b or 0.01), Decimal(error or 0.01) ** 2
        try:
            observed_term = (s + b) * (1 + s * b / (b * b + (s + b) * variance)).ln()
            return float(
                (
                    2
                    * (
                        observed_term
                        - b
                        * b
                        / variance
                        * (1 + variance * s / (b * (b + variance))).ln()
                    )
                ).sqrt()
            )
        except ArithmeticError:
            return 0.0


def test_significance_avoids_catastrophic_cancellation(spark):
    yields = [0.0, 1e-9, 0.3, 10.0, 20.0, 4e7, -0.2, -10.0]
    cases = list(itertools.product(yields, yields, [0.0, 1e-4, 3.0, 1e4, 1e12]))
    actual = evaluate(
        spark,
        statistics.expected_significance("s", "b", "e"),
        cases,
        "s double, b double, e double",
    )
    assert actual == pytest.approx(
        [significance_in_high_precision(*case) for case in cases], rel=1e-9, abs=0
    )
    assert actual[cases.index((10.0, 20.0, 3.0))] == pytest.approx(1.688414197692161)


def chi2_tail_in_closed_form(chi2, ndf):
    x, offset = chi2 / 2, ndf % 2 / 2
    terms = (
        math.exp((offset + i) * math.log(x) - x - math.lgamma(offset + i + 1))
        for i in range(ndf // 2)
    )
    return (math.erfc(math.sqrt(x)) if ndf % 2 else 0.0) + sum(terms)


def test_chi2_p_value_is_accurate_in_extreme_tail(spark):
    cases = list(
        itertools.product(
            [1e-6, 0.5, 3.0, 3.1, 19.0, 21.0, 60.0, 500.0, 1300.0],
            [1, 2, 3, 18, 19, 499],
        )
    )
    actual = evaluate(
        spark, statistics.chi2_p_value("chi2", "ndf"), cases, "chi2 double, ndf int"
    )
    assert actual == pytest.approx(
        [chi2_tail_in_closed_form(*case) for case in cases], rel=1e-10, abs=0
    )
    edge_cases = [(0.0, 4), (2000.0, 4), (None, None), (1.0, 0)]
    actual = evaluate(
        spark,
        statistics.chi2_p_value("chi2", "ndf"),
        edge_cases,
        "chi2 double, ndf int",
    )
    assert actual == [1.0, 0.0, None, None]


def test_kolmogorov_p_value(spark):
    actual = evaluate(
        spark,
        statistics.kolmogorov_p_value("z"),
        [(0.1,), (0.2,), (1.0,), (1.36,), (7.0,)],
        "z double",
    )
    assert actual == pytest.approx([1.0, 1.0, 0.27, 0.0494859, 0.0], abs=1e-6)


@pytest.mark.parametrize(
    "condition, meaning",
    [
        ("a>0||b>0&&c>0", lambda a, b, c: a > 0 or (b > 0 and c > 0)),
        ("!a>1", lambda a, b, c: (not a) > 1),
        ("!(a>1)&&!!b", lambda a, b, c: a <= 1 and b != 0),
        ("a<b<c", lambda a, b, c: (a < b) < c),
        ("a==b<c", lambda a, b, c: a == (b < c)),
        ("a>0==b>0!=c", lambda a, b, c: ((a > 0) == (b > 0)) != c),
        ("(a>0)+(b>0)+(c>0)>=2", lambda a, b, c: (a > 0) + (b > 0) + (c > 0) >= 2),
        ("abs(A-B*2)<=+1.5e0", lambda a, b, c: abs(a - b * 2) <= 1.5),
        ("a--1>002-.5*c", lambda a, b, c: a + 1 > 2 - 0.5 * c),
        ("a-b-c", lambda a, b, c: a - b - c != 0),
        ("  ", lambda a, b, c: True),
        (None, lambda a, b, c: True),
        (
            "&&".join(f"!(a>{n}&&b>{n})" for n in range(1, 400)),
            lambda a, b, c: not (a > 1 and b > 1),
        ),
    ],
    ids=lambda value: str(value)[:24] if isinstance(value, str) else "",
)
def test_selection_follows_c_operator_precedence(spark, condition, meaning):
    rows = list(itertools.product([-1.0, 0.0, 1.0, 2.0], repeat=3))
    actual = evaluate(
        spark, selection(condition, "abc"), rows, "a double, b double, c double"
    )
    assert actual == [meaning(*row) for row in rows]


# The injection payloads are synthetic test inputs.
@pytest.mark.parametrize(
    "condition",
    [
        "d>1",
        "(a>1&&b>",
        "a=1",
        "a&b",
        "a/2>1",
        "a**2>1",
        "a b",
        "abs>1",
        "abs()",
        "a(1)",
        "()",
        "a>1 and b>1",
        "a≥1",
        "abs(*a)",
        "a>1; DROP TABLE x",
        "__import__('os')",
        "reflect('java.lang.System','exit',1)",
    ],
)
def test_selection_rejects_invalid_conditions(spark, condition):
    with pytest.raises(InvalidCondition):
        selection(condition, "abc")


def test_mass_conditions_use_restricted_python_syntax(spark):
    rows = [(300.0, 150.0, 150.0), (600.0, 0.0, 600.0)]
    schema = "m1 double, m2 double, dm double"
    assert evaluate(spark, parse_mass_condition("100 < dm < 200"), rows, schema) == [
        True,
        False,
    ]
    assert evaluate(
        spark, parse_mass_condition("not m1 > 400 or dm / m1 == 2"), rows, schema
    ) == [True, False]
    for condition in (
        "label == 0",
        "M1 > 0",
        "m1.real > 0",
        "open('x')",
        "m1 in (1, 2)",
        "m1 > '1'",
    ):
        with pytest.raises(InvalidCondition):
            parse_mass_condition(condition)


def test_parses_masses_as_plain_decimals_from_third_and_fourth_tokens(spark):
    names = [
        "C1N2_Wh_300.0_150",
        "a_b_2.5_1_c",
        "C1N2_Wh_pilot",
        "a_b_1e3_0",
        "a_b_1._0",
        "a_b_1_0\n",
        "ttbar",
    ]
    dm = parse_sample_masses(col("name"))["dm"]
    assert evaluate(spark, dm, [(name,) for name in names], "name string") == [
        150.0,
        1.5,
        *[None] * 5,
    ]


def test_score_prefix():
    assert score_prefix("runs/2024-02-12/09:14:07.25/", "boosted") == "09_14_07.25"
    assert score_prefix("09:14:07.25", "net") == "NN_09_14_07_25"


def test_csv_parsing_matches_stdlib_csv_module(spark):
    csv_texts = [
        "a,b\r\nc",
        ',a,,"b,c",',
        '"a""b", c ,"d"e',
        'a"b,c"d',
        '"open,ended',
        '"' + "x," * 100_000 + '"',
    ]
    fields = transform(text.split_first_csv_line(col("text")), text.unquoted)
    original_limit = csv.field_size_limit(1_000_000)
    expected = [
        next(csv.reader(io.StringIO(csv_text, newline=""))) for csv_text in csv_texts
    ]
    csv.field_size_limit(original_limit)
    assert (
        evaluate(spark, fields, [(csv_text,) for csv_text in csv_texts], "text string")
        == expected
    )


def test_double_literals_round_trip_exactly(spark):
    values = [0.1, -1e-7, 1.7976931348623157e308, 1 / 3, INF, -INF]
    assert (
        list(spark.sql("SELECT " + ", ".join(map(double_literal, values))).first())
        == values
    )
    assert math.isnan(spark.sql(f"SELECT {double_literal(NAN)}").first()[0])


def test_deterministic_sum_is_order_independent_and_handles_extreme_values(spark):
    def compute_sum(*terms):
        return evaluate(
            spark, deterministic_sum(col("x")), [(term,) for term in terms], "x double"
        )[0]

    assert compute_sum(0.1, 0.2, 0.3) == compute_sum(0.3, 0.2, 0.1) == 0.6
    assert compute_sum(1e30, 1e30) == 2e30
    assert compute_sum(1e-40, 1e-40) == 2e-40
