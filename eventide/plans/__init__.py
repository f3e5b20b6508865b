"""Job plans: the event model as one composed plan, storage of published
tables, the loader, the ingest job, full and incremental builds."""
