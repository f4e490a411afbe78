"""Jobs that process the workbooks submitted by branches."""
