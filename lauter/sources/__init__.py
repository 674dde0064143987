"""Data sources: the paginated API, recorded responses, page file directories and table exports."""
