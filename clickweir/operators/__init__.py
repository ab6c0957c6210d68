"""DataFrame transformations for ingestion and bookkeeping."""
