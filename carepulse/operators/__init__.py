"""DataFrame operators: pages, ingest, text, entity models, sentiment, analytics."""
