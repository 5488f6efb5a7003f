"""Contact-centre analytics on Spark.

Merges agent call legs, bot sessions, support tickets and post-call categories
into one nested contact table, and reports on channels, queues, markets and
load completeness. Stages are plain ``DataFrame -> DataFrame`` functions built
from Spark's own operators; runnable jobs live in :mod:`callfold.jobs`.
"""
