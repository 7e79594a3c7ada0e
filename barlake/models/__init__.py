"""Training, versioning, batch scoring and explaining the forecasting models, and learning from feedback."""
