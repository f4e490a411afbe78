"""Build the flat fact table from the raw feeds and the product sheet: one cleaned, masked and priced row per sale."""
