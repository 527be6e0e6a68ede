"""DataFrame operators that Spark lacks, composed from joins, aggregates and windows."""
