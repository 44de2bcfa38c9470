"""Models trained on logs and metrics. Both training and inference run as Spark jobs."""
