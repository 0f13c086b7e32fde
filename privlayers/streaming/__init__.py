"""Structured Streaming jobs over landing folders.

Each job reads files as they land in a folder (``readStream`` with a declared
schema), keeps its progress in a checkpoint folder, and can be stopped and
started again any number of times: the file source records which files it
has processed, and every sink is exactly-once (the Parquet file sink commits
through its own log; ``foreachBatch`` sinks overwrite a folder per batch id).
``trigger`` defaults to ``availableNow``: process what has landed, then stop.
"""
