"""Models fitted to historical data: effect estimates, forecasts, calibration and stop classification."""
