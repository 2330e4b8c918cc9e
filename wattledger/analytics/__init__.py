"""Reports on readings, daily summaries, tariffs and fetches, as DataFrame transformations."""
