"""Reading inputs and writing tables, reports, serving tables and model bundles."""
