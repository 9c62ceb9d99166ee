"""sparkfold: raw tables to evaluated models, every step a Spark job.

The library loads and profiles tables, cleans and imputes them, builds tabular
and text features, trains and tunes classifiers, clusters rows and reports
metrics.  Every operator takes and returns DataFrames; fitted state that is
model-sized (centres, vocabularies, coefficients, metrics) is the only thing
that ever reaches the Spark driver.

Layout:

* ``sources``    -- typed table readers and CSV round trips.
* ``functions``  -- Column expressions (number parsing, text cleaning, tokens).
* ``operators``  -- reusable DataFrame operators (cleaning, profiling,
  splitting, features, text, clustering, classification, tuning, metrics).
* ``plans``      -- the named jobs over the subscriber, vehicle, tweet,
  embedding and document tables, each a function ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs over the arriving tweet feed.
"""

__version__ = "0.1.0"
