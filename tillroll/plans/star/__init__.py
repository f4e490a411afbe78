"""The star schema that dashboards load: a fact table, three dimensions and a summary."""
