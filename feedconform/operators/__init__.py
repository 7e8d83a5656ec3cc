"""DataFrame-to-DataFrame operators: validation, verdict handling, joins, profiles."""
