"""Generated inputs for the scalar rules: rounding and period parsing."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine.functions.dates import parse_period
from vitrine.functions.numbers import round2


def expected_round2(x: float) -> float:
    scaled = Decimal(x * 100.0)  # the exact binary value of x * 100 in double
    return float(scaled.quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100.0


ties = st.integers(-10**6, 10**6).map(lambda n: n / 200.0)  # many exact .xx5 values
plain = st.floats(-1e7, 1e7, allow_nan=False, allow_infinity=False)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(ties, plain), min_size=1, max_size=300))
def test_round2_is_half_away_from_zero_on_the_scaled_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.r for r in df.select(round2("x").alias("r")).collect()]
    assert got == [expected_round2(v) for v in values]


@given(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2999, 12, 31)))
def test_period_text_with_or_without_leading_zeros(day):
    assert parse_period(f"{day.day}-{day.month}-{day.year:04d}") == day
    assert parse_period(f"{day.day:02d}-{day.month:02d}-{day.year:04d}") == day


@given(st.text(max_size=12))
def test_period_parser_never_accepts_garbage_silently(text):
    try:
        value = parse_period(text)
    except ValueError:
        return
    assert isinstance(value, dt.date)
    d, m, y = text.split("-")
    assert value == dt.date(int(y), int(m), int(d))
