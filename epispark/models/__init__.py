"""Statistical models: risk scores, forecasts, seasonal baselines, imputation and record linkage."""
