"""The text parsers against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.parsing import parse_date, parse_whole_number

TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\s{0,2}-?[0-9]{1,20}\s{0,2}", fullmatch=True),
    st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True),
    st.text(alphabet="0123456789-./e ntaN\t\x0b\x85\u00a0", max_size=12),
)


def number_rule(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\x0c\r")  # ASCII white space only
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def date_rule(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_whole_number(F.col("v")).alias("n"),
                    parse_date(F.col("v")).alias("d")).collect()
    assert [r.n for r in got] == [number_rule(v) for v in values]
    assert [r.d for r in got] == [date_rule(v) for v in values]
