"""marketloom: commerce analytics as Spark jobs.

Demand forecasting and inventory policy, return risk and fraud rings,
exchange offers, uplift targeting and shipping-price choice, each written
as DataFrame / Spark SQL / MLlib / Structured Streaming jobs over tables.

Layout:
  sources/    table readers, schema checks, writers and stored artefacts
  functions/  column expressions (rounding, normal quantile, hashing)
  operators/  reusable distributed operators (ordered prefix, components,
              stock ledger, curves)
  plans/      the jobs, one module per application area
  streaming/  Structured Streaming forms of the scoring jobs
"""

__version__ = "0.1.0"
