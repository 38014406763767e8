"""Standard errors and goodness-of-fit statistics for the negative-binomial model."""

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.functions.numbers import two_sided_normal_tail
from farecraft.models.demand import LEVEL_SCHEMA, NEGBIN_FEATURES, DemandModel
from farecraft.models.training import TrainingSet
from farecraft.models.zone_terms import Objective, ZoneFit
from farecraft.operators.features import zone_hour_key
from farecraft.runtime import create_small_dataframe
from farecraft.settings import DEFAULTS, Settings


class NegbinFit:
    """A fitted negative-binomial ``model``, with its training cells retained for inference."""

    def __init__(self, train: DataFrame, settings: Settings = DEFAULTS) -> None:
        self._data = TrainingSet.pack(train, NEGBIN_FEATURES)
        (self._estimate,) = self._data.fit([Objective(settings.dispersion)], settings)
        self.model = DemandModel.from_estimate(self._data, self._estimate)

    def coefficient_tests(self, confidence: float = 0.95) -> DataFrame:
        """Return each free coefficient with its standard error, z-test and confidence interval.

        Standard errors come from the inverse of the full model's expected information matrix. Its
        level block is diagonal, so only the small block of shared coefficients is inverted.
        """
        data, design = self._data, self._data.design
        schema = "kind string, term string, coef double, std_err double"
        coefs_df = create_small_dataframe(data.zones.sparkSession, [], schema)
        if data.cells:
            information = data.add_up(ZoneFit.information, [self._estimate])
            covariance = data.invert(information.reshape(design.width, design.width))
            terms = [("feature", name) for name in design.features]
            terms += [("weekday", str(day)) for day in design.weekdays]
            term_stats = zip(terms, self._estimate.shared, np.sqrt(np.diag(covariance)))
            shared_rows = [(*term, coef, std_err) for term, coef, std_err in term_stats]
            levels = data.tabulate(
                lambda zone_fit: zone_fit.levels_with_errors(covariance),
                self._estimate,
                f"{LEVEL_SCHEMA}, std_err double",
            )
            coefs_df = create_small_dataframe(
                data.zones.sparkSession, shared_rows, schema
            ).union(
                zone_hour_key(levels).selectExpr(
                    "'level'", "zone_hour", "level_effect", "std_err"
                )
            )
        margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("std_err")
        return coefs_df.withColumn("z", F.try_divide("coef", "std_err")).withColumns(
            {
                "p_value": two_sided_normal_tail(F.col("z")),
                "ci_lo": F.col("coef") - margin,
                "ci_hi": F.col("coef") + margin,
            }
        )

    def fit_statistics(self) -> DataFrame:
        """Return one row of in-sample goodness-of-fit statistics, or no rows for empty input."""
        schema = (
            "train_cells bigint, levels bigint, deviance double, pearson_chi2 double, "
            "log_likelihood double"
        )
        partials_df = self._data.tabulate(ZoneFit.goodness, self._estimate, schema)
        totals_df = partials_df.agg(
            *(F.sum(name).alias(name) for name in partials_df.columns)
        )
        return totals_df.filter("train_cells > 0").selectExpr(
            "train_cells",
            "levels",
            f"train_cells - levels - {self._data.design.width} AS df_resid",
            "deviance",
            "pearson_chi2",
            "log_likelihood",
        )

    def model_summary(self) -> DataFrame:
        """Return the slope and weekday coefficient tests, with ``fit_statistics`` on each row."""
        fit_stats = self.fit_statistics().select(F.struct("*")).scalar()
        tests_df = self.coefficient_tests().filter("kind != 'level'")
        return tests_df.withColumn("fit", fit_stats).select(*tests_df.columns, "fit.*")
