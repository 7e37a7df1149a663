"""Model-based alternatives to fixed rules: imputation, clustering, forecasts and anomaly scores."""
