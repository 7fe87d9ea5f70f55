"""tenantflow: multi-tenant ingestion and ingestion analytics on Apache Spark.

Tenants are described by profiles (file prefix, header, size cap, topics,
destinations, shard key and message quota). Staged CSV files are admitted
against those rules, their complete records are reshaped and stored per
tenant; JSON messages on topics are parsed with the same reshaping in batch
and in Structured Streaming, under an exact message quota. Every step is a
DataFrame transformation, so Catalyst plans and Spark distributes the work.
"""

__all__ = ["session", "profiles", "jobs"]
