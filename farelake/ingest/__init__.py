"""Jobs that ingest monthly trip files and archives into tables."""
