"""Block-wise sequence numbers: dense, unique and ordered within each group."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.functions.keys import with_sequence


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 200)),
                min_size=1, max_size=150, unique=True),
       st.integers(0, 10**12))
def test_sequence_is_dense_and_follows_position(spark, rows, base):
    df = spark.createDataFrame(rows, "grp int, pos long")
    got = with_sequence(df, "seq", F.lit(base), group="grp", position="pos", block=8).collect()
    seqs = sorted(r.seq for r in got)
    assert seqs == list(range(base + 1, base + len(rows) + 1))
    ordered = sorted(got, key=lambda r: (r.grp is not None, r.grp if r.grp is not None else 0, r.pos))
    assert [r.seq for r in ordered] == list(range(base + 1, base + len(rows) + 1))
