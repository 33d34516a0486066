"""Models trained on match data: forecasting, imputation, playing style clustering and outlier detection."""
