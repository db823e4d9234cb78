"""The named jobs: analytics, audits, batch building, loading and ingest."""
