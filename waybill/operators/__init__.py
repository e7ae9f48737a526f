"""DataFrame -> DataFrame steps of the trip jobs."""
