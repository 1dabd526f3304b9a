"""stockflow: a Spark warehouse job for long-format measurement feeds.

It turns landed, messy feeds (one row per location, date and labelled
measure) into checked staged tables, a star of three dimensions and two
facts, four analytic marts and report queries, and gates publication on a
declarative data-quality suite. Every step is a DataFrame function, so
Catalyst plans the work and it runs on any Spark cluster.

Layout:
    functions  column expressions (text cleaning, strict parsing, calendar)
    sources    landed tables, CSV landing files, manifests, file fingerprints
    operators  DataFrame -> DataFrame building blocks
    plans      the staging, warehouse, quality and publish jobs
    streaming  incremental staging of arriving files and manifests
"""

__version__ = "0.1.0"
