"""Multi-step batch jobs that maintain stored tables: ingestion, upserts, ledgers and backfill."""
