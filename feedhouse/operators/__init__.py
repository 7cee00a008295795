"""DataFrame -> DataFrame operators of the feed jobs."""
