"""Input preparation, training, scoring and evaluation for the purchase model."""
