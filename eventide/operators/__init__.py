"""DataFrame-to-DataFrame operators: event flattening and cleaning, keyed
upserts and incremental merges, marts, audiences, reports, data checks and
landing-zone diagnostics."""
