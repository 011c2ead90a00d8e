"""Spark-native analytics for location check-ins, tagged map polygons and friendship graphs.

Every public function is lazy and DataFrame-in, DataFrame-out, built from Spark's own
column expressions so Catalyst can prune, push down and plan the work:

* ``footfall.sources``    typed readers for the raw feeds and the stored-table helpers
* ``footfall.functions``  column expressions: tags, time of day, reprojection,
                          point-in-polygon and ellipsoidal distance
* ``footfall.operators``  table operators: de-duplication, the grid spatial join,
                          ordered pairs, lines, top-k with tie-breaks, skew salting
* ``footfall.plans``      the analyses (places, social, trajectories, graph, quality)
* ``footfall.streaming``  Structured Streaming jobs over the live check-in feed
* ``footfall.jobs``       one ``(spark, tables_dir)`` entry point per analysis
"""

__version__ = "0.1.0"
