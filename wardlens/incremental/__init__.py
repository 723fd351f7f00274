"""Jobs that incrementally update stored tables and reports from the change feeds."""
