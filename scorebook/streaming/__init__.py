"""Structured Streaming jobs over arriving sales files and storage notifications.

Each job reads its source incrementally with a checkpoint, handles every
micro-batch with ``foreachBatch`` and writes the batch's output into its own
``batch_id=<n>`` folder with overwrite, so a replayed batch rewrites the same
rows instead of adding to them.  ``availableNow`` triggers process everything
present and stop, which is how scheduled runs and tests drive them.
"""
