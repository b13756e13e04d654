"""Convert LightGBM parameters to tree settings, for models that were tuned in LightGBM.

Trees are grown by the same rules, but binning, random sampling and categorical encoding differ,
so predictions will not match LightGBM's.
"""

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from offermill.ml.trees import MAX_DEPTH, TreeSettings

# Documented LightGBM parameters that affect a regression tree, as name: (default, *aliases).
_PARAM_DEFAULTS_AND_ALIASES = {
    "learning_rate": (0.1, "shrinkage_rate", "eta"),
    "num_leaves": (31, "num_leaf", "max_leaves", "max_leaf", "max_leaf_nodes"),
    "max_depth": (-1,),
    "max_bin": (255, "max_bins"),
    "min_data_in_leaf": (20, "min_data_per_leaf", "min_data", "min_child_samples"),
    "min_gain_to_split": (0.0, "min_split_gain"),
    "lambda_l1": (0.0, "reg_alpha", "l1_regularization"),
    "lambda_l2": (0.0, "reg_lambda", "lambda", "l2_regularization"),
    "feature_fraction": (1.0, "sub_feature", "colsample_bytree"),
    "bagging_fraction": (1.0, "sub_row", "subsample", "bagging"),
    "bagging_freq": (0, "subsample_freq"),
    "boost_from_average": (True,),
    "use_missing": (True,),
}

# Parameters supported only with these values, which all select gradient boosting on squared error.
_SQUARED_ERROR_ALIASES = (
    "regression",
    "regression_l2",
    "l2",
    "mean_squared_error",
    "mse",
)
_ALLOWED_VALUES = {
    "objective": _SQUARED_ERROR_ALIASES,
    "metric": _SQUARED_ERROR_ALIASES,
    "boosting": ("gbdt", "gbrt"),
    "boosting_type": ("gbdt", "gbrt"),
}

# Logging and threading parameters, which do not affect the model.
_IGNORED_PARAMS = ("verbose", "verbosity", "num_threads", "nthread", "n_jobs")


def tree_settings(params: Mapping[str, Any]) -> dict[str, Any]:
    """Convert LightGBM parameters to a dict usable as ``treeSettings`` or as a tuning candidate.

    Omitted parameters use LightGBM's defaults. Unlimited depth maps to ``MAX_DEPTH``, and each
    level costs one pass over the data. Any ``bagging_freq`` above 0 resamples rows for every tree.
    Raises ``ValueError`` for duplicate or unsupported parameters, including those that belong on
    the regressor itself, such as the seed and the number of boosting rounds.
    """
    remaining = {
        name: value for name, value in params.items() if name not in _IGNORED_PARAMS
    }
    resolved = {}
    for name, (default, *aliases) in _PARAM_DEFAULTS_AND_ALIASES.items():
        values = [
            remaining.pop(alias) for alias in (name, *aliases) if alias in remaining
        ]
        if len(values) > 1:
            raise ValueError(f"{name} is given under more than one name")
        resolved[name] = values[0] if values else default
    for name, value in remaining.items():
        if value not in _ALLOWED_VALUES.get(name, ()):
            raise ValueError(
                f"{name}={value!r} has no counterpart among the tree settings"
            )

    depth = resolved["max_depth"] if resolved["max_depth"] > 0 else MAX_DEPTH
    settings = TreeSettings(
        maxDepth=min(depth, max(resolved["num_leaves"] - 1, 1)),
        maxLeaves=resolved["num_leaves"],
        # stepSize scales twice the residual, whereas learning_rate scales the residual itself.
        stepSize=resolved["learning_rate"] / 2,
        maxBins=resolved["max_bin"],
        minInstancesPerNode=max(resolved["min_data_in_leaf"], 1),
        minSplitGain=resolved["min_gain_to_split"],
        l1Penalty=resolved["lambda_l1"],
        l2Penalty=resolved["lambda_l2"],
        featureFraction=resolved["feature_fraction"],
        subsamplingRate=(
            resolved["bagging_fraction"] if resolved["bagging_freq"] > 0 else 1.0
        ),
        startFromMean=resolved["boost_from_average"],
        routeMissing=resolved["use_missing"],
    )
    return asdict(settings)
