"""Where lines come from and where alerts go: tables, topics, log folders, alert tables."""
