"""Reports that detect bad input, broken views and retrieval leakage before they affect a model."""
