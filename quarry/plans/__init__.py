"""Jobs over the release tables, each a function of (spark, tables_folder)."""
