"""The three model families, as Spark MLlib estimators.

* ``lasso``: squared loss / (2n) + 0.8 x L1 on unscaled inputs, fitted
  exactly from a distributed Gram matrix (:mod:`ledgercast.models.lasso`).
* ``gbm``: 100 boosted depth-3 regression trees with squared loss. MLlib fits
  each tree to twice the residual, so its step size is half the usual
  learning rate of 0.1.
* ``xgboost``: deeper boosted trees (depth 6, learning rate 0.3 in the same
  halved convention) with up to 500 rounds, stopped after 20 rounds without
  improvement of the held-out RMSE (see :func:`fit_early_stopped`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame

from ledgercast.models.boosting import best_round
from ledgercast.models.lasso import LassoModel, fit_lasso

LASSO_PENALTY = 0.8
MAX_ROUNDS = 500
PATIENCE = 20


@dataclass(frozen=True)
class FitResult:
    model: PipelineModel | LassoModel
    rounds: int | None = None


def assembler(inputs: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")


def mllib_lasso(max_iter: int = 10_000, tol: float = 1e-12) -> LinearRegression:
    """MLlib's elastic-net regression set to the same objective, for comparison."""
    return LinearRegression(featuresCol="features", labelCol="label", regParam=LASSO_PENALTY,
                            elasticNetParam=1.0, standardization=False, fitIntercept=True,
                            solver="normal", maxIter=max_iter, tol=tol)


def gbm(rounds: int = 100, seed: int = 123) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", lossType="squared",
                        maxIter=rounds, maxDepth=3, stepSize=0.05, seed=seed)


def boosted(rounds: int, seed: int = 123) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", lossType="squared",
                        maxIter=rounds, maxDepth=6, stepSize=0.15, seed=seed)


def fit_pipeline(estimator, inputs: list[str], train: DataFrame) -> PipelineModel:
    return Pipeline(stages=[assembler(inputs), estimator]).fit(train)


def fit_early_stopped(inputs: list[str], train: DataFrame, test: DataFrame,
                      max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE,
                      first_rounds: int | None = None) -> FitResult:
    """Boosted trees stopped ``patience`` rounds after the best held-out RMSE.

    Boosting with full sampling is deterministic, so a model of r rounds is
    the prefix of any longer one. The rounds grow geometrically until
    ``patience`` rounds in a row bring no gain on the test rows (or
    ``max_rounds`` is reached), starting from ``patience + 1`` rounds so that a
    best first round stops at once; the model is then refit at the best round.
    """
    rounds = min(first_rounds or patience + 1, max_rounds)
    while True:
        model = fit_pipeline(boosted(rounds), inputs, train)
        tree_model = model.stages[-1]
        assembled = model.stages[0].transform(test)
        curve = tree_model.evaluateEachIteration(assembled, "squared")
        best, stopped = best_round(curve, patience)
        if stopped or rounds >= max_rounds:
            break
        rounds = min(max_rounds, max(2 * rounds, best + patience))
    if best != rounds:
        model = fit_pipeline(boosted(best), inputs, train)
    return FitResult(model, best)


def fit_family(family: str, inputs: list[str], train: DataFrame,
               test: DataFrame | None = None, gbm_rounds: int = 100) -> FitResult:
    """Fit one family; the early-stopped family needs the held-out rows."""
    if family == "lasso":
        return FitResult(fit_lasso(train, inputs))
    if family == "gbm":
        return FitResult(fit_pipeline(gbm(gbm_rounds), inputs, train), gbm_rounds)
    if family == "xgboost":
        if test is None:
            raise ValueError("early stopping needs held-out rows")
        return fit_early_stopped(inputs, train, test)
    raise ValueError(f"unknown model family {family!r}")
