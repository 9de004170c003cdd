"""Source table readers and storage for tables, reports and forecasts."""
