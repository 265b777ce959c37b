"""Pure DataFrame operators: staging, joins, reporting tables, dashboard panels,
further reports, data checks and landing-feed validation."""
