"""Price model training, persistence, inference and evaluation."""
