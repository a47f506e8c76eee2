"""Risk calculations that combine positions with rates: the Value-at-Risk fact table, reports and portfolio jobs."""
