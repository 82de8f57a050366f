"""Column functions shared by the loaders and reports."""
