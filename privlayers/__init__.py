"""privlayers: pseudonymised, model-ready customer tables on Apache Spark.

The library turns raw CRM and billing extracts into layered tables:

* Bronze: the extracts landed unchanged as versioned Parquet snapshots.
* Silver: billing rows with a charge joined to CRM rows, the CPF replaced by a
  salted SHA-256 digest and e-mail and phone masked, raw personal data removed.
* Gold: the churn feature table (0/1 flags, typed amounts) for model training.

Every operator is a DataFrame transformation built from Spark's own functions,
so Catalyst plans, prunes and pushes down as usual. Sub-packages:

``functions``  column expressions (hashing, masks, CPF checks, amount parsing)
``operators``  table operators (joins, flags, sampling, profiles, audits)
``sources``    CSV, Parquet snapshot tables and raw landing lines
``plans``      layer jobs that combine the operators, and their policies
``streaming``  Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
