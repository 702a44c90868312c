"""Column helpers against plain Python, on generated inputs."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions import dates, text
from ledgerline.functions import json as js

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(alphabet="abcXYZ é ]", max_size=6),
)
values = st.recursive(scalars, lambda kids: st.one_of(st.lists(kids, max_size=3), st.dictionaries(st.sampled_from("kqz"), kids, max_size=3)), max_leaves=6)
docs = st.one_of(
    st.dictionaries(st.sampled_from(["k", "q"]), values, max_size=2).map(json.dumps),
    st.dictionaries(st.sampled_from(["k", "q"]), values, max_size=2).map(lambda d: json.dumps(d)[:-1]),  # truncated
    st.just(""), st.just("not json"), st.none(),
)


def _python_kind(text_value):
    try:
        doc = json.loads(text_value)
    except (TypeError, ValueError):
        return None, None
    if not isinstance(doc, dict) or "k" not in doc:
        return "absent", None
    return type(doc["k"]).__name__, doc["k"]


@settings(max_examples=5, deadline=None)
@given(st.lists(docs, min_size=1, max_size=40))
def test_json_helpers_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    doc = js.parse("t")
    rows = df.select("i", js.string_value(doc, "$.k").alias("s"), js.scalar_text(doc, "$.k").alias("x"),
                     js.is_object(doc, "$.k").alias("o"), js.is_array(doc, "$.k").alias("a")).collect()
    for r in rows:
        kind, value = _python_kind(batch[r["i"]])
        assert r["s"] == (value if kind == "str" else None)
        if kind in ("int", "bool"):
            assert r["x"] == json.dumps(value)
        elif kind == "str":
            assert r["x"] == value
        else:
            assert r["x"] is None
        assert bool(r["o"]) == (kind == "dict")
        assert bool(r["a"]) == (kind == "list")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab ]\t", max_size=8)), min_size=1, max_size=30))
def test_text_helpers_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    rows = df.select("i", text.length_without_trailing_spaces("t").alias("n"), text.quote_name("t").alias("q"),
                     text.strict_int("t").alias("v")).collect()
    for r in rows:
        t = batch[r["i"]]
        assert r["n"] == (None if t is None else len(t.rstrip(" ")))
        assert r["q"] == (None if t is None else "[" + t.replace("]", "]]") + "]")
        assert r["v"] is None


def test_year_range_and_day_count(spark):
    df = spark.createDataFrame(
        [(dt.date(2015, 12, 31), dt.datetime(2016, 1, 1, 0, 5)), (dt.date(2016, 1, 1), dt.datetime(2016, 1, 1, 23, 59)),
         (dt.date(2016, 12, 31), None)],
        "d date, ts timestamp_ntz",
    )
    rows = df.select(dates.in_year("d", 2016).alias("y"), dates.days_from("d", "ts").alias("n"), dates.month_start("d").alias("m")).collect()
    assert [r["y"] for r in rows] == [False, True, True]
    assert [r["n"] for r in rows] == [1, 0, None]
    assert [r["m"] for r in rows] == [dt.date(2015, 12, 1), dt.date(2016, 1, 1), dt.date(2016, 12, 1)]


def test_iso_date_and_integers(spark):
    df = spark.createDataFrame([("2015-02-28",), ("2015-02-30",), ("03/01/2015",), (" 12 ",), ("1e3",)], "t string")
    rows = df.select(text.iso_date("t").alias("d"), text.strict_int("t").alias("i")).collect()
    assert [r["d"] for r in rows] == [dt.date(2015, 2, 28), None, None, None, None]
    assert [r["i"] for r in rows] == [None, None, None, 12, None]
    assert df.filter(text.contains_ignore_case("t", "E3")).count() == 1


def test_json_text_must_be_one_value(spark):
    from ledgerline.functions import json as js

    # Made-up texts, some deliberately broken.
    texts = {'{"a":1}': True, ' [1, 2] ': True, "3": True, '"x"': True, "null": True, '{"a":1} x': False, "1, 2": False, "1],[2": False, '1},{"w":2': False, "": False, '{"a"': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", js.parse("t").isNotNull().alias("ok")).collect()
    assert {r["t"]: r["ok"] for r in rows} == texts
