"""The jobs: HR, title catalog, rental medallion pipeline, validation, layout and sales."""
