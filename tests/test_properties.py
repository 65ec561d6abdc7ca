"""Property tests: lenient casts against a plain-Python model, and the curation of one scan
against per-object curation followed by a union."""

from __future__ import annotations

import math
import re
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curata import tables
from curata.functions import lenient_float, lenient_int
from curata.operators import union_all
from curata.plans.curation import clean_and_split

TRIM = "".join(chr(i) for i in range(0x21)) + chr(0x7F)
NUMBER = re.compile(r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|(?i:nan|inf|infinity))")
FLAG = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def model_float(text):
    if text is None:
        return None
    t = text.strip(TRIM)
    if not NUMBER.fullmatch(t):
        return None
    low = t.lower().lstrip("+-")
    if low == "nan":
        return math.nan
    if low in ("inf", "infinity"):
        return -math.inf if t.startswith("-") else math.inf
    value = float(t.rstrip("fFdD"))
    if abs(value) > 3.4028235677973366e38:
        return math.copysign(math.inf, value)
    return struct.unpack("f", struct.pack("f", value))[0]


def model_int(text):
    if text is None:
        return None
    t = text.strip(TRIM)
    if not FLAG.fullmatch(t):
        return None
    whole = t.split(".", 1)[0]
    if whole in ("", "+", "-"):
        return 0
    value = int(whole)
    return value if -(2**31) <= value < 2**31 else None


texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-.0123456789eEfFdDnNaAiIyx,", max_size=12),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[fd]?[ ]?\Z"),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_casts_match_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", lenient_float("t").alias("f"), lenient_int("t").alias("i")).collect()
    for r in rows:
        want_f, want_i = model_float(r.t), model_int(r.t)
        assert r.i == want_i, (r.t, r.i, want_i)
        if want_f is None or r.f is None:
            assert r.f is None and want_f is None, (r.t, r.f, want_f)
        elif math.isnan(want_f):
            assert math.isnan(r.f), r.t
        else:
            # Rounding once from text and rounding via a double agree except on rare ties.
            assert r.f == want_f or math.isclose(r.f, want_f, rel_tol=2**-23), (r.t, r.f, want_f)


def test_one_scan_equals_union_of_objects(spark, tiny_dir):
    records = tables.records(spark, tiny_dir)
    keys = [r.object_key for r in records.select("object_key").distinct().collect()]
    per_object = union_all(clean_and_split(records.filter(records.object_key == k)) for k in keys)
    whole = clean_and_split(records)
    assert sorted(map(tuple, per_object.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
