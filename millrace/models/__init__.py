"""Model training, persistence, inference and explainability."""
