"""procura: procurement risk analytics on Spark.

Validates and reconciles purchasing, receiving, inventory and demand extracts,
scores every open order line with explainable rules, replays case-handling
commands into an append-only history, and serves queues, KPIs and a reporting
star schema.  Every job is a DataFrame plan; see README.md.
"""

__all__ = ["config", "session"]
