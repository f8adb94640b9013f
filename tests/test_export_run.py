"""Tests for step ordering in the pipeline from raw exports to completed files."""

from threading import Barrier

import pytest

from pricemend.operators.fitted_state import FittedState
from pricemend.plans import exports
from pricemend.sources import tables
from pricemend.sources.archives import restore_exports
from tests.helpers import simulate_crash


def test_fits_scoring_state_concurrently_with_training_then_loads_tiers(
    spark, odd_dir, tmp_path, monkeypatch
):
    history_path = restore_exports(
        tables.history_csv(spark, odd_dir), f"{tmp_path}/history"
    )
    outage_path = restore_exports(
        tables.outage_csv(spark, odd_dir), f"{tmp_path}/outage"
    )
    barrier, steps = Barrier(2, timeout=120), []

    def fake_train(*_):
        barrier.wait()
        steps.append("train")

    monkeypatch.setattr(exports, "train_and_validate", fake_train)
    monkeypatch.setattr(exports, "load_tiers", lambda *_: steps.append("load"))
    monkeypatch.setattr(FittedState, "fit", lambda *_: simulate_crash(barrier.wait()))
    with pytest.raises(ConnectionError):
        exports.run(
            spark, history_path, outage_path, f"{tmp_path}/models", f"{tmp_path}/output"
        )
    assert steps == ["train", "load"]
