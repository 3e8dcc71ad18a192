"""Property tests: Spark expressions and folds against plain-Python statements of the rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from medalla.functions import text

NUMBER_TEXT = st.text(alphabet="0123456789.,- a", max_size=9)


def py_br_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    if t == "":
        return None
    t = t.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
        return None
    return Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


def py_year(s):
    if s is None or not re.fullmatch(r"[0-9]{1,4}", s):
        return None
    return int(s)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=1, max_size=40))
def test_br_number_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.n for r in df.select(text.br_number("x").alias("n")).collect()]
    assert got == [py_br_number(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 \n-", max_size=6)), min_size=1, max_size=40))
def test_safe_year_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r.y for r in df.select(text.safe_year("x").alias("y")).collect()] == [py_year(v) for v in values]


T0 = dt.datetime(2026, 1, 1)
EVENT = st.tuples(
    st.sampled_from(["r1", "r2"]), st.sampled_from(["a", "b"]), st.sampled_from([None, 0, 1]),
    st.sampled_from(["queued", "running", "success", "failed"]), st.integers(0, 5),
    st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 99)),
    st.one_of(st.none(), st.sampled_from(["e1", "e2"])),
)


def py_fold(events):
    steps = {}
    for e in events:
        steps.setdefault((e[1], e[3], -1 if e[4] is None else e[4]), []).append(e)
    out = set()
    for (run, task, _key), evs in steps.items():
        def order(e):
            return (e[6], e[0])
        cur = max(evs, key=order)
        started = [e[7] for e in evs if e[7] is not None]
        rec = [e for e in evs if e[9] is not None]
        err = [e for e in evs if e[10] is not None]
        maps = [e[4] for e in evs if e[4] is not None]
        out.add((run, task, max(maps) if maps else None, cur[5], min(started) if started else None,
                 max(rec, key=order)[9] if rec else None, max(err, key=order)[10] if err else None, cur[6]))
    return out


CELL = st.text(alphabet='ab ;,"x', max_size=5)


def _csv_line(cells, delim):
    out = []
    for c in cells:
        if '"' in c or delim in c:
            out.append('"' + c.replace('"', '""') + '"')
        else:
            out.append(c)
    return delim.join(out)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(CELL, min_size=1, max_size=6), min_size=1, max_size=20), st.sampled_from([";", ","]))
def test_split_cells_round_trip(spark, rows, delim):
    from pyspark.sql import functions as F

    from medalla.sources.csv_lines import split_cells

    lines = [(i, _csv_line(cells, delim)) for i, cells in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r.i: r.cells for r in df.select("i", split_cells(F.col("line"), F.lit(delim)).alias("cells")).collect()}
    assert got == {i: cells for i, cells in enumerate(rows)}
