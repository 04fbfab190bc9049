"""Model evaluation: curves, thresholds, financial metrics and calibration."""
