"""Default and recovery models: features, training, scoring, explainability and validation."""
