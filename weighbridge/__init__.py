"""Waste and recycling analytics on Apache Spark.

Facilities file annual tonnage reports. This package combines those reports with a site registry and county
boundaries to publish maps and dashboards, and runs data quality checks to catch entry errors before publication.
"""

__version__ = "0.1.0"
