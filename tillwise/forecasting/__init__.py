"""Daily multi-series forecasting: features, models, validation, recursive prediction and feature attribution."""
