import math

from hypothesis import given, settings
from hypothesis import strategies as st

from worldtone.functions.doubles import java_double_text, java_text

EXAMPLES = {
    1.0: "1.0", 100.0: "100.0", 1e7: "1.0E7", 9999999.999999998: "9999999.999999998", 1e-3: "0.001",
    0.000999: "9.99E-4", -2.5e-4: "-2.5E-4", 3.17e69: "3.17E69", float("inf"): "Infinity",
    float("-inf"): "-Infinity", 1e23: "1.0E23",
    6.514683903777745e16: "6.514683903777745E16", -2.16509800295858: "-2.16509800295858",
    1.0028007538972583: "1.0028007538972583", 123456.789: "123456.789",
}


def test_examples():
    for value, text in EXAMPLES.items():
        assert java_text(value) == text, value
    assert java_text(float("nan")) == "NaN"
    assert java_text(0.0) == "0.0" and java_text(-0.0) == "-0.0"


@settings(max_examples=2000, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_round_trip_and_shortest(x):
    text = java_text(x)
    assert float(text) == x
    if x != 0:
        mantissa = text.lstrip("-").split("E")[0]
        digits = mantissa.replace(".", "").strip("0")
        if len(digits) > 1:
            assert float(f"{x:.{len(digits) - 2}e}") != x
    assert ("E" in text) == (x != 0 and not (1e-3 <= abs(x) < 1e7))


def test_column_form(spark):
    rows = spark.createDataFrame([(v,) for v in EXAMPLES] + [(None,)], "x double").select(
        "x", java_double_text("x").alias("t")).collect()
    for r in rows:
        assert r.t == (None if r.x is None else EXAMPLES[r.x])
