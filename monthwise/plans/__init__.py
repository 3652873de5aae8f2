"""Jobs: whole pipelines and the named reports, each taking (spark, folder)."""
