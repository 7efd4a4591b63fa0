"""Jobs that incrementally update stored tables from batches of landed rows."""
