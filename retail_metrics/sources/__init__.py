"""Feed schemas, readers, CSV ingest and table sinks."""
