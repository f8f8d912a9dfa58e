"""DataFrame-to-DataFrame operators: cleaning, reports, text, spatial joins, chart statistics."""
