"""Jobs: operators wired to stored tables, parameters and output folders."""
