"""Check that randomised and approximate jobs are reproducible and stay within their error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from centrate.plans import archive, features, profiling, states, states_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql, collect_tuples
from tests.support.fleet import Reading


def is_within_sampling_tolerance(n_sampled: int, total: int, fraction: float) -> bool:
    return (
        abs(n_sampled - total * fraction)
        <= 4 * math.sqrt(total * fraction * (1 - fraction)) + 1
    )


def test_sample_is_subset_with_expected_fraction_per_parameter(spark, fleet, odd_dir):
    sample = [
        Reading(*row) for row in collect_tuples(archive.sample_readings(spark, odd_dir))
    ]
    sample_counts = Counter(row.nome_parametro for row in sample)
    for name, total in Counter(
        row.nome_parametro for row in fleet.tables["readings"]
    ).items():
        assert is_within_sampling_tolerance(sample_counts[name], total, 0.1)
    assert (
        archive.sample_readings(spark, odd_dir)
        .exceptAll(archive.sample_readings(spark, odd_dir, 1.0))
        .isEmpty()
    )


def test_duplicate_rows_are_sampled_independently(spark, fleet, tmp_path):
    data_dir = fleet.having(readings=[Reading()] * 5000).write(tmp_path)
    assert is_within_sampling_tolerance(
        archive.sample_readings(spark, data_dir).count(), 5000, 0.1
    )


def test_sample_depends_on_seed_but_not_input_partitioning(spark, settings, odd_dir):
    baseline = collect_tuples(archive.sample_readings(spark, odd_dir))
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    assert_same_rows(archive.sample_readings(spark, odd_dir), baseline)
    with pytest.raises(AssertionError):
        assert_same_rows(archive.sample_readings(spark, odd_dir, seed=1), baseline)


def test_train_test_split_is_complete_reproducible_and_partitioned_by_subset(
    spark, settings, fleet, odd_dir, tmp_path
):
    expected = brute_force.states(fleet.tables["readings"])
    split_df = features.split_train_test(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        split_df.drop("subset"),
        [(first_row, *values) for first_row, values in expected.items()],
    )
    assert is_within_sampling_tolerance(
        split_df.where("subset = 'test'").count(), len(expected), 0.2
    )
    assert {path.name for path in tmp_path.rglob("subset=*")} == {
        "subset=train",
        "subset=test",
    }
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(features.split_train_test(spark, odd_dir), split_df)


def test_approx_quantiles_are_within_rank_error_bound(spark, fleet, odd_dir):
    values = defaultdict(list)
    for row in fleet.tables["readings"]:
        if row.nome_parametro is not None and brute_force.finite(row.valore):
            values[row.nome_parametro].append(row.valore)
    result = collect_tuples(profiling.approx_parameter_quantiles(spark, odd_dir))
    assert len(result) == 5 * len(values)
    for name, percent, n_values, estimate in result:
        assert n_values == len(values[name]) and estimate in values[name]
        assert (
            sum(value < estimate for value in values[name])
            <= (percent / 100 + 0.001) * n_values
        )
        assert (
            sum(value <= estimate for value in values[name])
            >= (percent / 100 - 0.001) * n_values
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_state_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql(data_dir, states_sql.EXACT_STATE_COUNTS)[1])
    for estimated, expected in zip(
        sorted(collect_tuples(states.approx_distinct_states(spark, data_dir))),
        exact,
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.02)
