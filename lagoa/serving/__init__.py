"""Read-only SQL access to the stored tables, and the standard SQL reports."""
