"""Property tests: column functions agree with plain Python on generated inputs."""

import re
from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from radlens.functions.dates import age_in_years, parse_iso_date
from radlens.functions.text import count_mentions
from radlens.functions.timing import turnaround_minutes

SETTINGS = settings(max_examples=15, deadline=None)

date_strings = st.one_of(
    st.dates(min_value=date(1900, 1, 1), max_value=date(2099, 12, 31)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
    st.text(alphabet="0123456789-/ NA\t", max_size=12),
    st.none())


def _python_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*", s)
    if not m:
        return None
    try:
        return date.fromisoformat(m.group(1))
    except ValueError:
        return None


@SETTINGS
@given(st.lists(date_strings, min_size=1, max_size=40))
def test_parse_iso_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert got == [_python_date(v) for v in values]


times = st.datetimes(min_value=datetime(2020, 1, 1), max_value=datetime(2030, 1, 1))


@SETTINGS
@given(st.lists(st.tuples(times, times), min_size=1, max_size=40))
def test_turnaround_minutes_truncates_each_side(spark, pairs):
    df = spark.createDataFrame(pairs, "r timestamp_ntz, o timestamp_ntz")
    got = [r.m for r in df.select(turnaround_minutes("r", "o").alias("m")).collect()]

    def minute_index(t):
        return (t.replace(second=0, microsecond=0) - datetime(1970, 1, 1)) // timedelta(minutes=1)

    assert got == [minute_index(r) - minute_index(o) for r, o in pairs]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abAB ", max_size=30)), min_size=1, max_size=30),
       st.text(alphabet="abAB", min_size=1, max_size=3))
def test_count_mentions_is_non_overlapping_and_case_blind(spark, texts, term):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(count_mentions("t", term).alias("n")).collect()]
    assert got == [None if t is None else t.lower().count(term.lower()) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.dates(min_value=date(1900, 1, 1), max_value=date(2030, 12, 31)),
                          st.dates(min_value=date(1900, 1, 1), max_value=date(2030, 12, 31))),
                min_size=1, max_size=40))
def test_age_in_years_counts_completed_birthdays(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, a date")
    got = [r.y for r in df.select(age_in_years("b", "a").alias("y")).collect()]
    assert got == [a.year - b.year - ((a.month, a.day) < (b.month, b.day)) for b, a in pairs]
