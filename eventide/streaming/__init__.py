"""Structured Streaming forms of the loader, the ingest job and the
incremental model: each reads its input as a file stream, applies every
micro-batch with ``foreachBatch`` into an append-only change log (so a
replayed batch changes nothing), keeps progress in a checkpoint folder and
can run with ``trigger(availableNow=True)`` to take what is there and stop."""
