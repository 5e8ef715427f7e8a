"""DataFrame-to-DataFrame operators: extraction, cleaning, views, report, profiles, loading."""
