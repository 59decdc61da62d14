from radlens.operators.parallelism import SPREAD, salted_join, spread_rows


def test_spread_rows_only_when_asked(spark):
    one = spark.range(1000).coalesce(1)
    assert spread_rows(one) is one
    spread = spread_rows(one, 4)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    spark.conf.set(SPREAD, "3")
    try:
        assert spread_rows(one).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(SPREAD)


def test_salted_join_equals_the_plain_join(spark):
    large = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)] + [(None, -1)], "k long, v long")
    small = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (None, "d")], "k long, name string")
    for how in ("inner", "left"):
        plain = sorted(map(str, large.join(small, "k", how).collect()))
        assert sorted(map(str, salted_join(large, small, "k", "v", how).collect())) == plain
