"""End-to-end jobs (import, train, detect, replay) and the named reports
built on them.  Functions taking ``(spark, tables_dir)`` read the raw tables
from ``tables_dir`` and return one DataFrame each."""
