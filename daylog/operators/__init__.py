"""DataFrame-to-DataFrame operators of the daily-notes pipeline."""
