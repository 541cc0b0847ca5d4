"""martwright: a retail star-schema and data-mart engine on PySpark.

Flat, denormalised sales lines (staging) become a star schema of six
dimensions and a sales fact; the star becomes six reporting marts; report,
analytics and data-quality queries run over staging, star and marts.  Every
step is a DataFrame-to-DataFrame function; jobs in ``martwright.plans.pipeline``
write results as versioned Parquet tables.
"""

__version__ = "0.1.0"
