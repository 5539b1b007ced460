"""thermolake: home climate telemetry on Spark.

The library lands sensor messages, validates and deduplicates them, keeps a
typed readings table and computes the analytic reports over it. Every step is
a DataFrame function, so jobs compose with ``df.transform`` and Catalyst plans
the whole chain.
"""

__all__ = ["schema"]
