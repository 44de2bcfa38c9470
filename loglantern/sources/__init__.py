"""Log sources: live topics, history collections, stored tables and load tests."""
