"""Jobs that write tables: the stages of the yearly pipeline and their incremental updates."""
