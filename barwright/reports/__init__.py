"""Gold layer reports: dashboard views, summaries, previews and ad hoc SQL."""
