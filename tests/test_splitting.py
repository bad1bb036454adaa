import hashlib
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from deedstat.operators import splitting
from deedstat.operators.reshaping import create_small_dataframe
from deedstat.plans.cleaning import CLEAN_COLUMNS, clean_sales
from deedstat.plans.holdout import split_train_validation
from deedstat.sources.store import StoredTable
from tests.comparing import assert_same_rows


def split_by_sorting(rows, share, seed):
    targets = [target for _, target in rows]
    boundaries = set(np.quantile(targets, [0.25, 0.5, 0.75])) - {min(targets)}
    sorted_rows = sorted(
        rows, key=lambda row: (hashlib.md5(f"{seed}:{row[0]}".encode()).digest(), row)
    )
    flagged_rows = []
    for stratum in range(4):
        stratum_rows = [
            row
            for row in sorted_rows
            if sum(bound < row[1] for bound in boundaries) == stratum
        ]
        quota = math.ceil(len(stratum_rows) * Fraction(str(share)))
        flagged_rows += [
            (*row, stratum, rank < quota) for rank, row in enumerate(stratum_rows)
        ]
    return flagged_rows


def assert_matches_reference_split(spark, rows, share=0.1, seed=1):
    df = create_small_dataframe(spark, rows, "id BIGINT, y DOUBLE").repartition(3)
    actual = splitting.stratified_split(df, "y", "id", share, seed).collect()
    assert_same_rows(actual, split_by_sorting(rows, share, seed))


@pytest.mark.parametrize(
    "targets",
    [range(1, 45), [7] * 30, [1] * 30 + [2, 3, 4], [1, 2, 3] + [9] * 30, [5]],
    ids=["distinct", "all equal", "tied at the bottom", "tied at the top", "one row"],
)
def test_holds_out_exact_quota_per_stratum(spark, targets):
    assert_matches_reference_split(
        spark, [(i, float(target)) for i, target in enumerate(targets)]
    )


def test_split_with_custom_share_and_seed(spark):
    assert_matches_reference_split(
        spark, [(-i, i % 97 / 7) for i in range(9000)], share=0.35, seed=42
    )


def test_finds_cutoff_outside_estimated_band(spark, monkeypatch):
    monkeypatch.setattr(splitting, "_BAND_SIGMAS", 0.001)
    assert_matches_reference_split(spark, [(i, float(i)) for i in range(2000)])


def test_duplicate_ids_are_split_at_quota(spark):
    rng = random.Random(3)
    duplicates = [(77, float(rng.randrange(12))) for _ in range(400)]
    assert_matches_reference_split(
        spark, duplicates + [(i, float(i % 12)) for i in range(20)]
    )


def test_rejects_out_of_range_share(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splitting.stratified_split(spark.range(3), "id", "id", share=10)


def test_stored_splits_contain_each_clean_sale_once(spark, odd_register, tmp_path):
    split_train_validation(spark, odd_register, str(tmp_path))
    training, validation = (
        StoredTable(spark, tmp_path / name).read().select(*CLEAN_COLUMNS).collect()
        for name in ("training", "validation")
    )
    assert len(training) > len(validation) > 0
    assert_same_rows(training + validation, clean_sales(spark, odd_register).collect())
