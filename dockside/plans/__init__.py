"""Load plans for the six stored model tables: full refresh, daily update and restatement."""
