"""Models trained on historical readings: forecasting, imputation, clustering, anomalies and source apportionment."""
