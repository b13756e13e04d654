"""Test leaf limits, regularization and missing-value routing against a reference tree."""

import math
import random
from itertools import product

import pytest

from offermill.cli import main
from offermill.ml.lightgbm_params import tree_settings
from tests.helpers import table, collect_tuples

SCHEMA = "x double, y double, label double"


def offers(n_rows=300):
    """Generate synthetic rows whose label treats a missing x as high and a missing y as low."""
    rng, rows = random.Random(0), []
    for _ in range(n_rows):
        x, y = (rng.choice([None, *map(float, range(7))]) for _ in range(2))
        rows.append(
            (x, y, 50 + (6 if x is None else x) * (1 + (y or 0)) + rng.gauss(0, 1))
        )
    return rows


def reference_leafwise_predictions(rows, residuals, settings):
    """Return per-row predictions from a tree grown leaf-wise with an exhaustive split search."""

    def leaf_value(leaf):
        residual_sum = sum(residuals[i] for i in leaf)
        thresholded_sum = math.copysign(
            max(abs(residual_sum) - settings.l1Penalty, 0), residual_sum
        )
        return thresholded_sum / (len(leaf) + settings.l2Penalty)

    def leaf_loss(leaf):
        prediction = leaf_value(leaf)
        penalty = settings.l2Penalty * prediction**2 + 2 * settings.l1Penalty * abs(
            prediction
        )
        return sum((residuals[i] - prediction) ** 2 for i in leaf) + penalty

    def iter_splits(leaf):
        fill_values = (-1, 7) if settings.routeMissing else (-1,)
        for fill_value, feature, threshold in product(fill_values, (0, 1), range(7)):
            values = {
                i: fill_value if rows[i][feature] is None else rows[i][feature]
                for i in leaf
            }
            left = frozenset(i for i in leaf if values[i] < threshold)
            if min(len(left), len(leaf - left)) >= settings.minInstancesPerNode:
                yield leaf_loss(leaf) - leaf_loss(left) - leaf_loss(
                    leaf - left
                ), leaf, left

    depths = {frozenset(range(len(rows))): 0}
    while len(depths) < (settings.maxLeaves or math.inf):
        candidates = [
            s
            for leaf in depths
            if depths[leaf] < settings.maxDepth
            for s in iter_splits(leaf)
        ]
        gain, leaf, left = max(candidates, default=(0, None, None))
        if gain <= settings.minSplitGain + 1e-9:
            break
        depths |= dict.fromkeys([left, leaf - left], depths.pop(leaf) + 1)
    predictions = {i: leaf_value(leaf) for leaf in depths for i in leaf}
    return [predictions[i] for i in range(len(rows))]


def test_tree_settings_resolves_lightgbm_defaults_and_aliases():
    defaults = tree_settings({"objective": "regression", "metric": "l2", "verbose": -1})
    assert (defaults["maxLeaves"], defaults["maxDepth"], defaults["stepSize"]) == (
        31,
        10,
        0.05,
    )
    assert tree_settings({"subsample": 0.5}) == defaults
    bagging_settings = tree_settings(
        {"subsample": 0.5, "subsample_freq": 1, "reg_lambda": 2}
    )
    assert bagging_settings == defaults | {"subsamplingRate": 0.5, "l2Penalty": 2}


@pytest.mark.parametrize(
    ("params", "complaint"),
    [
        ({"objective": "huber"}, "objective"),
        ({"drop_rate": 0.1}, "drop_rate"),
        ({"eta": 0.1, "learning_rate": 0.2}, "more than one name"),
        ({"max_depth": 15}, "maxDepth"),
        ({"num_leaves": 1}, "maxLeaves"),
        ({"lambda_l1": -1}, "l1Penalty"),
    ],
)
def test_tree_settings_rejects_unsupported_params(params, complaint):
    with pytest.raises(ValueError, match=complaint):
        tree_settings(params)


def test_cli_reports_unsupported_param(capsys):
    with pytest.raises(SystemExit):
        main(["train", "catalog", "model", "--lightgbm-params", '{"boosting": "dart"}'])
    assert "boosting='dart'" in capsys.readouterr().err
