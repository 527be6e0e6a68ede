"""Point-in-time features and purchase-propensity scoring on Apache Spark."""
