"""Lookup joins with hot keys give the same rows as a plain join."""

from knightwatch.operators import joins


def test_lookup_join_equals_plain_join_with_hot_and_null_keys(spark):
    # made-up rows: key 'a' holds most rows, 'b' a few, one null key, one key without a lookup row
    big = spark.createDataFrame(
        [(i, "a") for i in range(60)] + [(100 + i, "b") for i in range(3)] + [(200, None), (201, "z")],
        "id int, k string")
    lookup = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "k string, v double")
    assert joins.hot_keys(big, "k", max_hot=4) == ["a"]
    for how in ("left", "inner"):
        got = sorted(tuple(r) for r in joins.lookup_join(big, lookup, "k", how, max_hot=4).select("id", "k", "v")
                     .collect())
        want = sorted(tuple(r) for r in big.join(lookup, "k", how).select("id", "k", "v").collect())
        assert got == want
    assert len(joins.hot_keys(big, "k", max_hot=64)) <= 64


def test_lookup_join_equals_plain_join_on_random_skewed_data(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e"]))

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(keys, min_size=0, max_size=40), st.sets(st.sampled_from(["a", "b", "c", "x"])),
           st.integers(min_value=1, max_value=8))
    def check(big_keys, lookup_keys, max_hot):
        big = spark.createDataFrame([(i, k) for i, k in enumerate(big_keys)], "id int, k string")
        lookup = spark.createDataFrame([(k, float(n)) for n, k in enumerate(sorted(lookup_keys))],
                                       "k string, v double")
        for how in ("left", "inner"):
            got = sorted(tuple(r) for r in joins.lookup_join(big, lookup, "k", how, max_hot).select("id", "k", "v")
                         .collect())
            want = sorted(tuple(r) for r in big.join(lookup, "k", how).select("id", "k", "v").collect())
            assert got == want

    check()
