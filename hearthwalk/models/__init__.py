"""Model scoring, explanation and training."""
