"""DataFrame-to-DataFrame operators over raw lines and the log table."""
