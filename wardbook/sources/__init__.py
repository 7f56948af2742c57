"""Reading raw feeds and request tables, and storing table snapshots."""
