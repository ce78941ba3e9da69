"""memberflow: membership retention analytics on Spark DataFrames.

Raw CRM and usage exports go in; labelled membership terms, per-term funnel
and activity features, and a churn/renewal logistic model come out. Every
step is a ``DataFrame -> DataFrame`` function so that Catalyst sees the
whole plan and the work is distributed by Spark.
"""

__version__ = "0.1.0"
