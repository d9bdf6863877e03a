"""Where data comes from and goes to: raw tables, the table store, CSV files
(on disk or as a table of lines) and the transaction channel."""
