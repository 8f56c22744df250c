"""Jobs: operators wired to tables, each a function of a session and input paths."""
