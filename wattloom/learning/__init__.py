"""Statistical models for telemetry: forecasting, imputation, classification and similarity search."""
