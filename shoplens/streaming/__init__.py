"""Structured Streaming versions of the intake, mart and metric jobs.

Every stream writes through a checkpoint in the lake, so a restart resumes at
the first uncommitted micro-batch.  Sinks are either Spark's file sink (whose
commit log makes appends exactly-once) or ``foreachBatch`` writers that
overwrite a folder named by the batch id, so a replayed batch replaces its own
output instead of adding to it.
"""
