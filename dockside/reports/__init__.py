"""Reports on the silver and gold tables, for buyers, finance, logistics and account managers."""
