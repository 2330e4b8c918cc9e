"""Models fitted to meter readings: forecasting, clustering, similarity and load disaggregation."""
