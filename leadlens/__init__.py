"""leadlens: B2B sales-funnel analytics on Spark.

Consolidates CRM sheet exports into one lead table, back-fills firmographics from
landed company-lookup responses, derives features, measures cohort lift, and trains,
evaluates and explains lead and ICP (ideal customer profile) models, all as
DataFrame -> DataFrame operators and pyspark.ml stages.
"""

__version__ = "0.1.0"
