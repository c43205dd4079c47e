"""Table writes: replace, register, upsert and the monthly loads."""
