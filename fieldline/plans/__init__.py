"""Jobs that read and write stored tables: the ingest run, rollup merges,
the quality log, archiving and table round trips."""
