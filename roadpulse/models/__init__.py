"""Training, applying and evaluating risk models."""
