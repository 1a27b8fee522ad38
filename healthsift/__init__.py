"""healthsift: Spark jobs that clean and analyse browser health reports.

A browser profile uploads its whole day-by-day history again and again, each
time under a new report id.  The jobs in this package flatten those JSON
reports into typed tables, count platforms and add-ons, remove exact
duplicate uploads and find superseded ("orphaned") uploads by comparing their
histories.  Everything is expressed with DataFrame operations so that Spark
plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
