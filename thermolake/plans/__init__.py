"""Query plans: reports over the readings table, topic diagnostics and jobs."""
