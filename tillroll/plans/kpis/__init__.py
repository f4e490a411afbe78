"""The KPI report: revenue and orders broken down by one dimension at a time, plus headline metrics."""
