"""Models trained on event data: propensity, recommendations, segmentation, forecasting, risk."""
