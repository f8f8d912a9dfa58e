"""Generated inputs: clock parsing and column-name cleaning agree with direct Python definitions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.functions.clock import clock_seconds
from farebox.operators.cleaning import clean_column_name

CLOCKISH = st.text(alphabet="0123456789: x", min_size=0, max_size=10)


def _python_seconds(text):
    m = re.match(r"^([0-9]+):([0-9]+):([0-9]+)", text)
    if not m:
        return None
    h, mi, s = (int(g) for g in m.groups())
    return h * 3600 + mi * 60 + s


@settings(max_examples=1, deadline=None)
@given(st.lists(CLOCKISH, min_size=50, max_size=80))
def test_clock_seconds_matches_python(spark, texts):
    texts = [t for t in texts if len(t) < 10] + ["25:10:00", "8:5:0", "08:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clock_seconds("t")).collect()]
    assert got == [_python_seconds(t) for t in texts]


@given(st.text(alphabet="AbC -./\\()_x", max_size=20))
def test_clean_column_name_rules(name):
    out = clean_column_name(name)
    assert out == out.lower()
    assert not any(ch in out for ch in " -./\\()")
    assert len(out) == len(name) - name.count("(") - name.count(")")
