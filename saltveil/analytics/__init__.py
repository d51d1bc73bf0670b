"""Analytics queries over raw or curated shop data."""
