"""Report plans: each is a function from RetailTables to a lazy DataFrame."""
