"""Data quality profiles, audits and checks for the raw inputs and the effects of cleaning."""
