"""Where trips come from and where results go: files, catalog tables, layers."""
