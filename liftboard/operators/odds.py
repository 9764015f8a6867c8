"""Treatment effect on the odds of clicking, adjusted for registration status and device."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.vocabulary import MOBILE, TREATMENT

_TERMS = {
    "treatment": f"experiment_group = '{TREATMENT}'",
    "registered": "is_registered <=> 1",
    "mobile": f"device_type <=> '{MOBILE}'",
}


def fit_adjusted_odds_ratios(units: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression for each experiment that has both arms and return base odds and odds ratios.

    L2 regularization subtracts ``l2_penalty / 2`` times the sum of squared coefficients (intercept included)
    from the log-likelihood, which keeps the fit finite when a segment never or always clicks. The three
    predictors are binary, so Spark pre-aggregates each experiment to at most eight rows before fitting.
    """
    terms = list(_TERMS)
    odds_columns = ["base_odds", *(f"odds_ratio_{term}" for term in terms)]
    columns = ["experiment_id", "n_units", *odds_columns]

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["treatment"].nunique() < 2:
            return pd.DataFrame(columns=columns)
        pdf = pdf.sort_values(terms)
        x = np.column_stack([np.ones(len(pdf)), pdf[terms].to_numpy(float)])
        n = pdf["n"].to_numpy(float)
        k = pdf["k"].to_numpy(float)
        beta = np.zeros(x.shape[1])
        for _ in range(500):
            p = 1 / (1 + np.exp(-x @ beta))
            hessian = (x.T * (n * p * (1 - p))) @ x + l2_penalty * np.eye(len(beta))
            step = np.linalg.solve(hessian, x.T @ (k - n * p) - l2_penalty * beta)
            # Damp the Newton step to prevent overshooting: no cell's log-odds may change by more than 1.
            beta += step / max(1, np.abs(x @ step).max())
            if np.abs(step).max() < 1e-12:
                break
        return pd.DataFrame(
            [[pdf["experiment_id"].iloc[0], pdf["n"].sum(), *np.exp(beta)]],
            columns=columns,
        )

    cells = units.groupBy(
        "experiment_id",
        *(F.expr(condition).alias(term) for term, condition in _TERMS.items()),
    ).agg(F.count("*").alias("n"), F.sum("had_click").alias("k"))
    schema = "experiment_id string, n_units long, " + ", ".join(
        f"{name} double" for name in odds_columns
    )
    return cells.groupBy("experiment_id").applyInPandas(fit, schema)
