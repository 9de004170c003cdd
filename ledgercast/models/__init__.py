"""Training, persistence, scoring and prediction explanations for boosted-tree models."""
