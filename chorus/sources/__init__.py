"""Reading the stored tables and saved search replies, and writing results."""
