"""A credit model learned from the customers scored so far."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnworks.functions.scoring import credit_grade

#: Trees, each learned without the customers that it predicts.
FOLDS = 3
#: The fewest scored customers to learn from.
LEAST_SCORED = 60


def _inputs(customers: DataFrame) -> DataFrame:
    ready = customers.where(F.col("income").isNotNull() & F.col("loan_amt").isNotNull())
    fold = F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).alias("fold")
    return VectorAssembler(inputCols=["income", "loan_amt"], outputCol="features").transform(
        ready.select("user_id", "income", "loan_amt", F.col("credit_score").cast("double"), fold))


def fit_credit_model(customers: DataFrame, folder: str) -> list[DecisionTreeRegressionModel]:
    """Learn credit_score from income and loan_amt and save the trees below ``folder``,
    which must be new. Fails with fewer than ``LEAST_SCORED`` scored customers."""
    scored = _inputs(customers).where(F.col("credit_score").isNotNull())
    count = scored.count()
    if count < LEAST_SCORED:
        raise ValueError(f"{count} scored customers are too few to learn from")
    tree = DecisionTreeRegressor(labelCol="credit_score", maxDepth=5, maxBins=64, seed=1,
                                 minInstancesPerNode=max(10, count // 100))
    models = [tree.fit(scored.where(F.col("fold") != fold)) for fold in range(FOLDS)]
    for fold, model in enumerate(models):
        model.save(f"{folder}/fold-{fold}")
    return models


def load_credit_model(folder: str) -> list[DecisionTreeRegressionModel]:
    """The trees that :func:`fit_credit_model` saved."""
    return [DecisionTreeRegressionModel.load(f"{folder}/fold-{fold}") for fold in range(FOLDS)]


def predict_scores(customers: DataFrame, models: list[DecisionTreeRegressionModel]) -> DataFrame:
    """A score and grade for every customer with income and loan amount, from the tree
    that never saw the customer's own score."""
    rows = _inputs(customers)
    for fold, model in enumerate(models):
        rows = model.setPredictionCol(f"score_{fold}").transform(rows)
    score = F.coalesce(*[F.when(F.col("fold") == fold, F.col(f"score_{fold}")) for fold in range(FOLDS)])
    return rows.select("user_id", score.alias("predicted_score")).withColumn(
        "grade", credit_grade("predicted_score"))


def train_credit_model(customers: DataFrame, folder: str) -> DataFrame:
    """Learn a model, save it in ``folder`` and predict every customer's score with it."""
    return predict_scores(customers, fit_credit_model(customers, folder))
