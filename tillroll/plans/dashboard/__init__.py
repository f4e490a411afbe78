"""Dashboard datasets: measures, slicers, visuals and trends.

Unlike the KPI report, dashboards treat null as a regular group and use the product master's category.
"""
