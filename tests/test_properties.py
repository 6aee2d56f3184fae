"""Property tests: column rules against plain-Python models of the same rule."""

from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.functions import parse_local_decimal, value_band

MONEY_TEXT = st.text(alphabet="0123456789.,-", max_size=10)


def local_decimal_model(text):
    if text is None:
        return None
    plain = text.replace(".", "").replace(",", ".")
    try:
        value = Decimal(plain)
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    cents = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return cents if len(cents.as_tuple().digits) <= 18 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), MONEY_TEXT), min_size=1, max_size=60))
def test_local_decimal_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_local_decimal("t")).collect()]
    assert got == [local_decimal_model(t) for t in texts]


def value_band_model(x):
    if x is None or x < 0:
        return None
    return sum(1 for start in (0, 25, 50, 75, 100, 250, 500) if x >= start)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2)), min_size=1,
                max_size=60))
def test_value_band_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(18,2)")
    got = [r[0] for r in df.select(value_band("x")).collect()]
    assert got == [value_band_model(v) for v in values]
