"""Uplift modeling: estimate the per-user treatment effect on click probability."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftboard.functions.ids import analysis_id
from liftboard.functions.measures import CLICKED, take
from liftboard.operators.learning import SCORE_DECIMALS, ProbabilityModel
from liftboard.sources.scratch import materialize
from liftboard.vocabulary import TREATMENT

_COVARIATES = ("user_type", "device_type", "earlier_activity")
_FEATURES = (
    *_COVARIATES,
    "treated",
    *(f"treated_{covariate}" for covariate in _COVARIATES),
)


def _with_treatment_features(users: DataFrame, is_treated: Column) -> DataFrame:
    """Add the treatment indicator and the interaction terms that let the effect vary by user segment."""
    interactions = {
        f"treated_{covariate}": F.when(is_treated, F.col(covariate))
        for covariate in _COVARIATES
    }
    return users.withColumns({"treated": is_treated, **interactions})


def predict_uplift(
    units: DataFrame, pre_period_events: DataFrame, n_folds: int = 2
) -> DataFrame:
    """Predict each unit's click probability under control and treatment, and their difference as ``uplift``.

    Only covariates that treatment cannot affect are used: user type, device type and activity in
    ``pre_period_events``. Predictions are out-of-fold, so comparing the arms among the top-scoring users
    gives an unbiased estimate of the gain from a targeted rollout.
    """
    pre_period_activity = pre_period_events.groupBy(
        analysis_id().alias("analysis_id")
    ).agg(*take([CLICKED]))
    users = materialize(
        units.join(pre_period_activity, "analysis_id", "left").selectExpr(
            "analysis_id",
            "experiment_group",
            "had_click",
            "user_type",
            "device_type",
            "CASE clicked WHEN true THEN 'clicked' WHEN false THEN 'visited' ELSE 'new' END AS earlier_activity",
            f"pmod(xxhash64(analysis_id), {n_folds}) AS fold",
        )
    )

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.col("fold") == fold
        train_df = _with_treatment_features(
            users.filter(~is_holdout), F.col("experiment_group") == TREATMENT
        )
        model = ProbabilityModel.fit(train_df, "had_click", _FEATURES)
        control_scores = model.score(
            _with_treatment_features(users.filter(is_holdout), F.lit(False)),
            "p_control",
        )
        return model.score(
            _with_treatment_features(control_scores, F.lit(True)), "p_treatment"
        )

    return reduce(DataFrame.unionByName, map(score_fold, range(n_folds))).select(
        "analysis_id",
        "experiment_group",
        "had_click",
        "p_control",
        "p_treatment",
        F.round(F.col("p_treatment") - F.col("p_control"), SCORE_DECIMALS).alias(
            "uplift"
        ),
    )
