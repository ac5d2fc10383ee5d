"""Machine learning jobs: fraud and anomaly scoring, customer segmentation and volume forecasts."""
