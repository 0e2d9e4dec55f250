"""Active learning for short-post sentiment on Spark.

Subpackages:

- ``sources``: readers and writers (CSV, tables, topic records), pinned schemas.
- ``functions``: column expressions for text cleaning and tokenizing.
- ``operators``: relational steps, splits and samples, features, learning,
  uncertainty selection, metrics and keyed tables.
- ``streaming``: Structured Streaming ingestion of topic records.
- ``plans``: the named jobs over the post tables, each taking a session and a
  folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
