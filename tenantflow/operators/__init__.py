"""DataFrame operators of the ingestion platform, each a plain DataFrame -> DataFrame step."""
