"""DataFrame operators of the pipeline, grouped by stage."""
