"""Demand models and robust price policies for metered trips, on Apache Spark."""

from farecraft.settings import DEFAULTS, Scenario, Settings

__all__ = ["DEFAULTS", "Scenario", "Settings"]
