"""Traffic models: bot classification, behaviour clustering, anomaly detection and forecasting."""
