"""leavewise: churn-propensity analytics on Spark.

The package profiles a labelled customer table, prepares features without
leakage, makes seeded stratified splits, fits and tunes MLlib classifiers,
evaluates scores with exact ranking metrics, turns scores into contact lists
with expected campaign value, and keeps these results current from streams.

Layout:

* ``schema``      column roles (target, identifiers, categorical, numeric).
* ``session``     session settings and the shared work folder.
* ``sources``     table reads, CSV tokenising and typing, sinks and stores.
* ``functions``   column expressions shared by the operators.
* ``operators``   DataFrame-in, DataFrame-out building blocks.
* ``plans``       end-to-end jobs and ready-made reports over the tables.
* ``streaming``   Structured Streaming versions of the scoring, targeting,
                  evaluation and ingest jobs.
"""

__version__ = "0.1.0"
