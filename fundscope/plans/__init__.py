"""Jobs taking (spark, tables_dir): cleaning, reports, modeling, ETL, publishing, merge, notebook."""
