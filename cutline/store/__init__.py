"""The feature store: view definitions, historical retrieval, and offline and serving tables."""
