"""panelmart: entity x period panel marts on Spark.

The library reads raw long and wide sources against column contracts, resolves
free-text entity names to canonical codes (never dropping one silently), builds a
validated star schema (one dimension, two facts), and derives per-capita, growth,
trend and weighted-ranking tables. Every step is a DataFrame transformation, so
Catalyst and adaptive query execution plan the work on whatever cluster runs it.

Layout:

* ``panelmart.sources``   readers, column contracts and the atomic table store
* ``panelmart.functions`` column expressions (match keys, guarded ratios, rounding)
* ``panelmart.operators`` resolution, reshaping, panel windows, quality checks, profiling
* ``panelmart.plans``     the star, the marts, scoring, rebuilds and incremental loads
* ``panelmart.streaming`` fact maintenance over a stream of loads
* ``panelmart.jobs``      one function per job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
