"""Property tests of tag text and registry merges on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import add_tags, normalize_tags
from reelhouse.operators.merge import tag_registry

TAGS = st.sampled_from(["favorites", "rated", "upcoming", "now_playing", "Rated", " rated", ""])
TEXT = st.one_of(st.none(), st.lists(TAGS, max_size=5).map(lambda xs: ",".join(xs)))
SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_normalize_is_idempotent_and_keeps_tags(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    once = df.select(normalize_tags("t").alias("t"))
    twice = once.select(normalize_tags("t").alias("t"))
    a, b = [r.t for r in once.collect()], [r.t for r in twice.collect()]
    assert a == b
    for text, out in zip(texts, a):
        expected = sorted({p.strip() for p in (text or "").split(",") if p.strip()})
        assert (out.split(",") if out else []) == expected


@SLOW
@given(TEXT, st.lists(TAGS.filter(bool), min_size=1, max_size=3))
def test_add_tags_is_a_sorted_set_union(spark, text, tags):
    df = spark.createDataFrame([(text,)], "t STRING")
    out = df.select(add_tags("t", F.array(*[F.lit(t) for t in tags])).alias("t")).first().t
    pieces = text.split(",") if text is not None else []
    assert out.split(",") == sorted(set(pieces) | set(tags))


REG = st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(1, 9)), TEXT), max_size=6, unique_by=lambda r: r[0])
SEEN = st.lists(st.tuples(st.integers(1, 8), TAGS.filter(bool)), max_size=8)


@SLOW
@given(REG, SEEN, SEEN)
def test_registry_updates_commute(spark, registry_rows, first, second):
    registry = spark.createDataFrame(
        [("movie", i, dt.date(2026, 1, d) if d else None, t) for i, d, t in registry_rows], schemas.SOURCE_REGISTRY
    )
    def seen(rows):
        return spark.createDataFrame([("movie", i, t) for i, t in rows], "kind STRING, id BIGINT, tag STRING")
    day1, day2 = F.lit(dt.date(2026, 1, 5)), F.lit(dt.date(2026, 1, 3))
    a = tag_registry(tag_registry(registry, seen(first), day1), seen(second), day2)
    b = tag_registry(tag_registry(registry, seen(second), day2), seen(first), day1)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    again = tag_registry(a, seen(first), day1)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, a.collect()), key=str)
