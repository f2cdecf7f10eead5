"""Packed postings lines parse back to the same term, file name and double."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from termweave.functions.packed import ambiguous_file_name, packed_line, parsed_fields

TERM_CHARS = st.sampled_from(list("ab#,.\t -_é数"))
NAME_CHARS = st.sampled_from(list("ab#,.= -_é+%"))

rows = st.lists(
    st.tuples(
        st.text(TERM_CHARS, min_size=1, max_size=8),
        st.text(NAME_CHARS, min_size=1, max_size=10),
        st.floats(allow_nan=False, allow_infinity=False, width=64),
    ),
    min_size=1,
    max_size=200,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_round_trip(spark, data):
    df = spark.createDataFrame(data, "term string, file_name string, value double")
    exportable = df.where(~ambiguous_file_name(F.col("file_name")))
    lines = exportable.select("term", "file_name", "value", packed_line(F.col("term"), F.col("file_name"), F.col("value")).alias("line"))
    fields = parsed_fields(F.col("line"))
    back = lines.select(
        "term", "file_name", "value",
        fields["term"].alias("t"), fields["file_name"].alias("f"), fields["value"].alias("v"), fields["reason"].alias("r"),
    ).collect()
    for r in back:
        assert r.r is None, r
        assert (r.t, r.f, r.v) == (r.term, r.file_name, r.value)
