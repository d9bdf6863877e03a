"""cardsentry: card-fraud detection on Spark.

The library loads cardholders and labelled card transactions, enriches each
payment with the cardholder's age and the distance from home to the merchant,
stores the rows by label, learns a one-hot feature model, balances the rare
fraud class against k-means centres of the legitimate rows, fits a random
forest, and scores a stream of JSON transaction messages into fraud alerts.
Batch and streaming share the same DataFrame functions, so training and
scoring cannot drift apart.

Layout:

* ``functions``  -- Column expressions (dates, distance, JSON text forms).
* ``sources``    -- table store, CSV readers, message channels.
* ``operators``  -- DataFrame -> DataFrame building blocks (joins, enrichment,
  dictionaries, features, balancing, forest, alerts).
* ``plans``      -- the end-to-end jobs (import, train, detect, replay) and
  the named reports built on them.
* ``streaming``  -- stream sources, decoding and checkpointed sinks.
"""

__version__ = "0.1.0"
