"""The ward's jobs as DataFrame transformations: repairs, checks, ingest,
reports, routines and table changes."""
