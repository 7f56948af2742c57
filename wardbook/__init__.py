"""wardbook: clinical-records analytics for an inpatient ward, on Spark.

The library loads raw feeds of specialties, drugs, doctors, patients, visits
and prescriptions, repairs and validates them on the way in, answers the
ward's reports, and applies salary raises and prescription renewals to whole
tables at once.  All work is expressed with DataFrame and Spark SQL
operations so that Catalyst plans it and executors run it in parallel.
"""

from wardbook.config import AS_OF, TABLES

__all__ = ["AS_OF", "TABLES"]
