"""Incremental versions of the counting and log jobs on Structured Streaming.

Sources are folders that receive new Parquet files. Counts live in the streaming state store
under the query's checkpoint location, so a stopped job resumes where it left off and counts
every input row once. Updated counts are published per micro-batch into a changelog table
(one folder per batch id, overwritten if the batch is replayed); ``current_counts`` reads the
latest count per key from it. Now and then a batch holds the whole table, so reading stays cheap.
"""
