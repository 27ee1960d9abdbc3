"""Jobs that load rides from a paginated API."""
