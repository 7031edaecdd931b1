"""Customer models checked by brute force and by held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from conftest import data_dir
from tillroll.plans import customer_models


@pytest.fixture(scope="module")
def segments(spark):
    return customer_models.customer_segments(spark, data_dir("sf0.01")).collect()


def test_each_customer_sits_in_its_nearest_segment(segments):
    raw = np.array([[math.log1p(r.recency_days), math.log1p(r.frequency), math.log1p(max(r.monetary, 0))] for r in segments])
    scaled = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    labels = np.array([r.segment for r in segments])
    centres = {s: scaled[labels == s].mean(axis=0) for s in set(labels)}
    order = sorted(centres)
    distances = np.stack([((scaled - centres[s]) ** 2).sum(axis=1) for s in order], axis=1)
    nearest = np.array(order)[distances.argmin(axis=1)]
    assert (nearest == labels).mean() >= 0.98


def test_segments_are_numbered_by_spend(segments):
    spend = {}
    for r in segments:
        spend.setdefault(r.segment, []).append(r.monetary)
    averages = [np.mean(spend[s]) for s in sorted(spend)]
    assert sorted(spend) == list(range(1, len(spend) + 1))
    assert averages == sorted(averages, reverse=True)
    assert len({r.customer_id for r in segments}) == len(segments)


def test_loyalty_model_is_checked_on_held_out_customers(spark):
    rows = customer_models.loyalty_score_model(spark, data_dir("sf0.01")).collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert any(r.was_unscored for r in rows) and not all(r.was_unscored for r in rows)
    known = [r.loyalty_score for r in rows if r.loyalty_score is not None]
    assert all(min(known) <= r.predicted_score <= max(known) for r in rows)
    # Scores here are not explained by behaviour, so the forest must at least not do
    # clearly worse than predicting the mean on customers it never saw.
    assert rows[0].held_out_rmse <= 1.1 * rows[0].mean_predictor_rmse
