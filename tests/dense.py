"""In-memory reference demand models that use a dense design matrix with one column per level."""

import math

import numpy as np
import pandas as pd

NEGBIN_FEATURES = ["log_price_zh", "log_distance", "log_duration"]
POISSON_FEATURES = [*NEGBIN_FEATURES, "log_speed", "rush_hour", "is_weekend"]


class DenseModel:
    """A GLM fitted by iteratively reweighted least squares (IRLS).

    Fits a ridge-penalized Poisson model if ``alpha`` is nonzero, and a negative binomial otherwise.
    """

    def __init__(
        self, train_df, features=None, alpha=0.0, dispersion=1.0, penalties=None
    ):
        self.alpha = alpha
        self.dispersion = 0.0 if alpha else dispersion
        features = features or (POISSON_FEATURES if alpha else NEGBIN_FEATURES)
        std_devs = train_df[features].std(ddof=0)
        self.divisors = std_devs.where((std_devs >= 1e-12) & (alpha > 0), 1.0)
        self.weekdays = sorted(set(train_df.day_of_week))[0 if alpha else 1 :]
        self.levels = sorted(set(train_df.zone_hour))

        design = self.design(train_df)
        x = design.to_numpy()
        self.y = train_df.trips.to_numpy(float)
        ridge = np.array(
            [(penalties or {}).get(term, alpha * len(x)) for _, term in design]
        )
        ridge[[kind == "intercept" for kind, _ in design]] = 0
        eta = np.log(self.y)
        for _ in range(500):
            mu = np.exp(eta)
            weight = mu / (1 + self.dispersion * mu)
            self.information = x.T @ (x * weight[:, None]) + np.diag(ridge)
            coef = np.linalg.solve(
                self.information, x.T @ (weight * (eta + self.y / mu - 1))
            )
            eta, prev_eta = x @ coef, eta
            if np.abs(eta - prev_eta).max() < 1e-10:
                break
        self.coef = pd.Series(coef, design.columns)
        self.mu = np.exp(eta)

    def design(self, cells):
        columns = {("intercept", "intercept"): 1.0} if self.alpha else {}
        columns |= {
            ("feature", name): cells[name] / scale
            for name, scale in self.divisors.items()
        }
        columns |= {
            ("weekday", str(day)): cells.day_of_week == day for day in self.weekdays
        }
        columns |= {("level", level): cells.zone_hour == level for level in self.levels}
        return pd.DataFrame(columns, index=cells.index).astype(float)

    def predict(self, cells):
        return np.exp(self.design(cells) @ self.coef)

    def slope(self, feature="log_price_zh"):
        return self.coef["feature", feature] / self.divisors[feature]

    def table(self):
        return self.coef.rename_axis(["kind", "term"]).reset_index(name="coef")

    def tests(self):
        table = self.table().assign(
            std_err=np.sqrt(np.diag(np.linalg.inv(self.information)))
        )
        z = table.coef / table.std_err
        margin = 1.959964 * table.std_err
        p_values = [math.erfc(abs(z_score) / math.sqrt(2)) for z_score in z]
        return table.assign(
            z=z, p_value=p_values, ci_lo=table.coef - margin, ci_hi=table.coef + margin
        )

    def log_likelihood(self):
        r = 1 / self.dispersion
        return sum(
            math.lgamma(y + r)
            - math.lgamma(r)
            - math.lgamma(y + 1)
            + r * math.log(r / (r + mu))
            + y * math.log(mu / (r + mu))
            for y, mu in zip(self.y, self.mu)
        )


def errors(cells: pd.DataFrame, predicted) -> dict:
    """Compute the cell count, observed and predicted trip totals, MAE and RMSE."""
    residuals = cells.trips - predicted
    return {
        "cells": len(cells),
        "observed_trips": cells.trips.sum(),
        "predicted_trips": predicted.sum(),
        "mae": residuals.abs().mean(),
        "rmse": math.sqrt((residuals**2).mean()),
    }
