"""Test that the sketch-based reports stay within their error bounds."""

from collections import Counter

import pytest

from tests.helpers import index_by_key
from vitrine.queries import profiles
from vitrine.schema import CATALOGUE_COLUMNS
from vitrine.sources.tables import read_table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def cells(spark, data_dir, table_name):
    table = read_table(spark, data_dir, table_name).toArrow()
    return {
        column: table[column].drop_null().to_pylist() for column in CATALOGUE_COLUMNS
    }


def test_cardinalities_are_within_five_percent(spark, data_dir):
    estimates = index_by_key(
        profiles.approx_column_cardinalities(spark, data_dir), "column_name"
    )
    for column, values in cells(spark, data_dir, "catalogue_rows").items():
        assert estimates[column].non_null == len(values)
        assert estimates[column].distinct_estimate == pytest.approx(
            len(set(values)), rel=0.05
        )


def test_length_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    rows = profiles.approx_cell_length_quantiles(spark, data_dir).collect()
    estimates = {(row.column_name, row.percentile): row for row in rows}
    for column, values in cells(spark, data_dir, "catalogue_records").items():
        lengths = [len(value) for value in values if value]
        for percentile in (50, 90, 99) if lengths else ():
            _, _, count, estimate = estimates.pop((column, percentile))
            assert count == len(lengths) and estimate in lengths
            assert (
                100 * sum(length <= estimate for length in lengths)
                >= (percentile - 0.5) * count
            )
            assert (
                100 * sum(length < estimate for length in lengths)
                <= (percentile + 0.5) * count
            )
    assert not estimates


def test_includes_all_frequent_words_and_excludes_rare_words(spark, data_dir):
    counts, totals = Counter(), Counter()
    for line in (
        read_table(spark, data_dir, "feed_lines").dropna(subset="value").collect()
    ):
        words = line.value.rstrip(" ").split(" ") if set(line.value) != {" "} else []
        counts.update((line.feed, word) for word in words)
        totals[line.feed] += len(words)

    rows = profiles.approx_frequent_words(spark, data_dir).collect()
    frequent = {key for key, count in counts.items() if count >= 0.002 * totals[key[0]]}
    assert frequent and frequent <= {(row.feed, row.word) for row in rows}
    for feed, word, estimate, feed_words in rows:
        assert feed_words == totals[feed]
        assert (
            abs(estimate - counts[feed, word])
            <= 0.001 * feed_words
            <= counts[feed, word]
        )
