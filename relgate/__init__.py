"""relgate: relationship-based access control and contact-network maintenance on Spark.

Every job works on whole tables with the DataFrame API: who may view or edit whom through
dated, directed and transitive relationships; filtering data by those grants; relationship
listing, validation, deduplication, expiry and merging; membership inheritance along
relationships; group membership with its subscription history; and access-filtered search.
"""

DEFAULT_AS_OF = "2026-01-15"
