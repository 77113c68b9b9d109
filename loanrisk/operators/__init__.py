"""DataFrame transformations: cleaning steps, reports and shared helpers."""
