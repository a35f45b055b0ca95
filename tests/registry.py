"""Job name to job function, for the tests: every plan function taking
(spark, root), as the command-line runner lists them."""

from cafebook.__main__ import jobs

JOBS = jobs()
