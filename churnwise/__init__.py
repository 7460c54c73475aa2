"""Spark-native subscription churn engine.

Turns a monthly recurring-revenue panel and a customer profile series into a
labelled feature matrix, screens and selects features, trains and calibrates a
boosted-tree churn classifier with Spark MLlib, and publishes churn
probabilities with per-feature explanations.  Every step is a DataFrame
transformation, so Catalyst plans it and it scales with the cluster.
"""

from churnwise.spec import PanelSpec, SplitSpec

__all__ = ["PanelSpec", "SplitSpec"]
