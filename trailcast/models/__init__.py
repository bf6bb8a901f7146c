"""Dense numerical routines that a task runs on one mini-batch. Spark handles batching, routing and aggregation."""
