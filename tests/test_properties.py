"""Property tests: exact means against Decimal, CSV cutting against a writer."""

import csv
import io
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelstats.functions import exact_mean_aggs, mean_half_even
from reelstats.sources.uploads import csv_records

ratings = st.lists(st.decimals(min_value=-20, max_value=20, places=3, allow_nan=False,
                               allow_infinity=False), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=ratings)
def test_mean_matches_decimal_half_even(spark, values):
    floats = [float(v) for v in values]
    df = spark.createDataFrame([(v,) for v in floats], "x double").repartition(4)
    got = df.agg(*exact_mean_aggs("x")).select(mean_half_even("_sum", "_n")).first()[0]
    exact = sum(Decimal(repr(v)).quantize(Decimal("0.000001")) for v in floats) / len(floats)
    assert got == float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


fields = st.one_of(st.text(alphabet=list('ab ,"\n\r\t中\\N'), max_size=8), st.just("\\N"))


@settings(max_examples=200, deadline=None)
@given(rows=st.lists(st.lists(fields, min_size=2, max_size=4), min_size=1, max_size=6),
       ending=st.sampled_from(["\n", "\r\n"]))
def test_csv_cut_recovers_written_rows(rows, ending):
    buf = io.StringIO()
    # Every field quoted, so "\N" stays text and empty fields stay empty.
    csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator=ending).writerows(rows)
    assert csv_records(buf.getvalue()) == rows


@settings(max_examples=200, deadline=None)
@given(rows=st.lists(st.lists(st.text(alphabet=list('ab ,"\n\r中'), max_size=8),
                              min_size=1, max_size=4), min_size=1, max_size=6))
def test_csv_cut_with_minimal_quoting(rows):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="\n").writerows(rows)
    assert csv_records(buf.getvalue()) == rows
