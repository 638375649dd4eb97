"""Plans that write: table storage, ingest, domain refresh, publishing, maintenance."""
