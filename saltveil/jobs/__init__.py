"""Jobs that load the raw zone, publish the curated zone and keep it up to date."""
