"""Model training on Spark: one module per task, all run by ``fitting.fit``."""
