"""Jobs: ingest, gold tables, reports and analytics, each a DataFrame program."""
