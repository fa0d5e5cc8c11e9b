"""Structured Streaming and incremental maintenance of the CRM tables.

Stateful work uses Spark's state store (checkpointed with the query), and
every sink is written per micro-batch into a folder named after the batch
id, so a replayed batch overwrites exactly what it wrote before: restarts
neither lose nor double-count a batch.
"""
