"""Bucketed RANK() equals Spark's own window RANK(), ties and nulls included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.functions.ranking import ranks_desc


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(min_value=-50, max_value=50))),
                min_size=1, max_size=120))
def test_bucketed_rank_equals_window_rank(spark, rows):
    df = spark.createDataFrame([(i, c, v) for i, (c, v) in enumerate(rows)], "id long, cat string, v long")
    got = ranks_desc(df, "v", {"r_all": [], "r_cat": ["cat"]}, buckets=4)
    want = (df.withColumn("r_all", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
              .withColumn("r_cat", F.rank().over(Window.partitionBy("cat").orderBy(F.col("v").desc_nulls_last()))))
    assert sorted(got.select("id", "r_all", "r_cat").collect()) == sorted(want.select("id", "r_all", "r_cat").collect())
