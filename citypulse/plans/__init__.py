"""Job-level plans: table bundles, query catalog and the batch job."""
