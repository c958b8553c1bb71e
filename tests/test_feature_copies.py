"""Test that jobs that scan the features only a few times materialize them once."""

import pytest

from spendcast.features.snapshots import FeatureSet
from spendcast.models.boosting import BoostedTrees
from spendcast.plans.model_folder import train_and_save
from spendcast.sources import workspace

FEATURES = FeatureSet({"total": ["sum", "max"]})
TREES = BoostedTrees(rounds=1)


@pytest.fixture
def copies(monkeypatch):
    """Record the directories that features are written to, whether as columns or as an array."""
    output_dirs = []
    original_write = workspace._write_and_read

    def spy_write(df, folder, *args):
        if {"total_sum", "features"} & set(df.columns):
            output_dirs.append(folder)
        return original_write(df, folder, *args)

    monkeypatch.setattr(workspace, "_write_and_read", spy_write)
    return output_dirs


def test_train_and_save_materializes_features_once(ledger, copies, tmp_path):
    trained = train_and_save(
        ledger, {"boosted": TREES}, str(tmp_path), "2011-11", features=FEATURES
    )
    assert trained.models["boosted"].rounds == len(copies) == 1
