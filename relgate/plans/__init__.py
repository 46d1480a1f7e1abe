"""Jobs over a folder of tables: each takes (spark, path, ...) and returns its result DataFrame.

Jobs that change tables also accept ``out_dir``; when given, the new table versions are
written there as snapshots (see relgate.sources.snapshots).
"""
