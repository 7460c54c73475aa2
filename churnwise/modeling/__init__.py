"""Model fitting, calibration, scoring, evaluation and explanations (Spark MLlib)."""
