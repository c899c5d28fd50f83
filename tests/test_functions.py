"""Column functions against plain Python versions over generated text, odd cases included."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadscope.functions.text import MARKUP_TOKENS, message_length, message_words
from threadscope.functions.timeparse import hour_of_week, parse_post_time

PATTERN = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])")


def py_post_time(date, time):
    text = " ".join(x for x in (date, time) if x is not None)
    m = PATTERN.fullmatch(text)
    if not m:
        return None
    mo, d, y, h, mi, s, ampm = m.groups()
    h, mi, s = int(h), int(mi), int(s)
    if not 1 <= h <= 12 or mi > 59 or s > 59:
        return None
    h = (0 if h == 12 else h) + (12 if ampm.upper() == "PM" else 0)
    try:
        return datetime.datetime(int(y), int(mo), int(d), h, mi, s)
    except ValueError:
        return None


def py_words(body):
    text = body.split("---")[0].lower()
    text = text.translate({ord(c): " " for c in "!-?,;()*"}).replace(".", "")
    return [w for w in text.split() if w not in MARKUP_TOKENS]


def py_length(body):
    cut = body.split("---")[0]
    return sum(len(w) + 1 for w in py_words(body)) + cut.count(".")


dates = st.one_of(
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32),
              st.sampled_from([2009, 2010, 2011, 2012])),
    st.builds(lambda m, d: f"{m:02d}/{d:02d}/2011", st.integers(1, 12), st.integers(1, 31)),
    st.sampled_from(["", "2/30/2011", "2/29/2012", "13/1/2010", "1/1/10", " 1/2/2010"]))
times = st.one_of(
    st.builds(lambda h, m, s, a: f"{h}:{m:02d}:{s:02d} {a}", st.integers(0, 13), st.integers(0, 60),
              st.integers(0, 60), st.sampled_from(["AM", "PM", "am", "pm", "Am", "XM"])),
    st.sampled_from(["", "12:00:00 AM", "12:00:00 PM", "07:05:09 PM", "1:2:3 PM", "11:59:59 pm "]))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(dates, times), min_size=50, max_size=200))
def test_post_time_parse(spark, pairs):
    df = spark.createDataFrame(pairs, "d string, t string")
    got = df.select("d", "t", parse_post_time("d", "t").alias("ts")).collect()
    for r in got:
        assert r.ts == py_post_time(r.d, r.t), (r.d, r.t)
        if r.ts is not None:
            how = spark.range(1).select(hour_of_week(F.lit(r.ts).cast("timestamp_ntz"))).first()[0]
            assert how == ((r.ts.isoweekday() % 7) * 24 + r.ts.hour)
            break


alphabet = st.sampled_from(list("abcXYZ019 .,!?;:()*-'\"#<>/\t\n") + [" ", "é", "ß", "İ", "😀", "---",
                                                                       "<br />", "<b>", "</p>", "..."])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(alphabet, max_size=40).map("".join), min_size=50, max_size=150))
def test_message_words_and_length(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = df.select("body", message_words(F.col("body")).alias("w"),
                    message_length(F.col("body")).alias("n")).collect()
    for r in got:
        assert list(r.w) == py_words(r.body), repr(r.body)
        assert r.n == py_length(r.body), repr(r.body)
