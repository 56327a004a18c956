"""Training configuration and hyperparameter grids."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from beatbook.ml.classifier import Classifier, Grid, build_param_grid
from beatbook.ml.forest import RandomForest
from beatbook.ml.linear_svc import LinearSvc
from beatbook.ml.naive_bayes import MultinomialBayes

# Hyperparameter search grids for the three model families being compared.
FULL_GRIDS = {
    RandomForest.name: build_param_grid(
        num_trees=(50, 100, 200), max_depth=(5, 10, 15), max_bins=(16, 32, 64)
    ),
    LinearSvc.name: build_param_grid(
        reg_param=(0.01, 0.1, 1.0), max_iter=(50, 100, 200), tol=(0.0001, 0.001, 0.01)
    ),
    MultinomialBayes.name: build_param_grid(smoothing=(0.1, 0.5, 1.0, 1.5, 2.0)),
}

MODEL_NAMES = tuple(FULL_GRIDS)

# One cheap parameter set per family, for runs where producing all outputs quickly matters more than model quality.
QUICK_GRIDS = {
    RandomForest.name: ({"num_trees": 50, "max_depth": 5, "max_bins": 32},),
    LinearSvc.name: ({"reg_param": 0.1, "max_iter": 50, "tol": 0.01},),
    MultinomialBayes.name: ({"smoothing": 1.0},),
}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for a training run: the number of top categories used as labels, data splits and search grids."""

    top_n: int = 10
    folds: int = 5
    train_ratio: float = 0.7
    seed: int = 42
    grids: Mapping[str, Grid] = field(default_factory=FULL_GRIDS.copy)

    def __post_init__(self) -> None:
        if self.top_n < 1 or self.folds < 2 or not 0 < self.train_ratio < 1:
            raise ValueError(
                "training needs at least one category, two folds and a train ratio between 0 and 1"
            )

    def without_search(self) -> "TrainingSettings":
        """Return a copy of these settings that uses :data:`QUICK_GRIDS`."""
        return replace(self, grids=QUICK_GRIDS)

    def classifiers(self) -> dict[str, Classifier]:
        """Return the classifiers to compare, keyed by name."""
        return {
            clf.name: clf
            for clf in (RandomForest(self.seed), LinearSvc(), MultinomialBayes())
        }


DEFAULT_SETTINGS = TrainingSettings()
