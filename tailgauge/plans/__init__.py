"""End-to-end pipelines: the daily run, derived table refresh, risk monitor publishing, audits and maintenance."""
