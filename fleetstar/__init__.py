"""fleetstar: a Spark-native car-hire warehouse.

Turns landed CRM exports (catalog pages, lead records, pipeline fetches) into
staging tables, type-2 histories, a status dictionary, dimensions and facts,
plus the reports a rental business runs over them. Everything is expressed as
DataFrame plans so Catalyst and adaptive execution choose the physical work.
"""

__version__ = "0.1.0"
