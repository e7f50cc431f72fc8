"""finrec: Spark-native recommendation jobs for a retail bank.

Three families of batch jobs share one set of source readers and column
functions:

* item-based collaborative filtering over customer product holdings
  (``finrec.plans.holdings`` and ``finrec.plans.cf``);
* a customer feature table, k-means segments with asset, debt and sex tags,
  and recency-weighted product popularity (``finrec.plans.features``,
  ``finrec.plans.segments`` and ``finrec.plans.popularity``);
* boosted-tree propensity models per product group, with class balancing
  and F1 evaluation (``finrec.plans.propensity``).

Every job is a ``DataFrame -> DataFrame`` plan; nothing is collected to the
driver except column statistics and model parameters.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
