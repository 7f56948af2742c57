"""Whole-run plans: loading all feeds into accepted tables, and the jobs that
write snapshots of them."""
