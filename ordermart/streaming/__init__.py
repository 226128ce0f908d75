"""Structured Streaming versions of the loads and reports.

Each job stores its checkpoint and tables in one folder and resumes from it on restart. Micro-batches
are committed under their batch ID, so Spark's retries after a failure are idempotent.

Downloads can arrive months late and must still be counted, so there are no watermarks: state grows
with the number of keys. On a cluster, use the RocksDB state store.
"""
