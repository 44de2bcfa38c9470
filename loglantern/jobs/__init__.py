"""Jobs that load and maintain the serving tables."""
