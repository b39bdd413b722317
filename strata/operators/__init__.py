"""DataFrame-to-DataFrame operators: conform, fill, enrich, dedupe, sinks."""
