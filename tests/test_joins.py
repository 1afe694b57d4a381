from collections import Counter


from clickatlas.operators.joins import DEFAULT_BROADCAST_ROWS, fits_broadcast, hot_keys, join_dimension, salted_join


def _facts(spark):
    # One hot key with a third of the rows, NULL keys, and ordinary keys.
    rows = [("hot", i) for i in range(300)] + [(None, i) for i in range(100)] + \
           [(f"k{i % 50}", i) for i in range(500)] + [("hot", 1)] * 3
    return spark.createDataFrame(rows, "key string, v long")


def _dim(spark):
    rows = [("hot", "a"), ("hot", "b"), ("k1", "x"), ("k2", "y"), ("k2", "y"), (None, "n"), ("zz", "q")]
    return spark.createDataFrame(rows, "key string, d string")


def test_salted_join_equals_plain_join(spark):
    facts, dim = _facts(spark), _dim(spark)
    for how in ("inner", "left"):
        plain = Counter(tuple(r) for r in facts.join(dim, "key", how).collect())
        salted = Counter(tuple(r) for r in salted_join(facts, dim, "key", how, hot_share=0.1, salts=8)
                         .select("key", "v", "d").collect())
        assert plain == salted


def test_hot_keys_finds_the_heavy_key(spark):
    assert [r["key"] for r in hot_keys(_facts(spark), "key", 0.2).collect()] == ["hot"]


def test_join_dimension_without_broadcast_equals_plain_join(spark):
    facts, dim = _facts(spark), _dim(spark)
    plain = Counter(tuple(r) for r in facts.join(dim, "key", "left").collect())
    shuffled = Counter(tuple(r) for r in join_dimension(facts, dim, "key", "left", max_broadcast_rows=0)
                       .select("key", "v", "d").collect())
    assert plain == shuffled


def test_few_but_wide_rows_do_not_fit_a_broadcast(spark):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text", "CAST(NULL AS string) AS missing")
    assert fits_broadcast(wide, 10, 11_000) and not fits_broadcast(wide, 9) and not fits_broadcast(wide, 10, 9_000)
    assert fits_broadcast(wide.limit(0), 0, 0)


def test_a_dimension_that_would_fill_the_driver_is_not_broadcast(spark):
    dim = spark.range(100).selectExpr("id", "repeat('x', 1000000) AS text")
    assert not fits_broadcast(dim, DEFAULT_BROADCAST_ROWS)
