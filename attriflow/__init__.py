"""attriflow: employee-attrition analytics as Spark DataFrame operators.

The package takes raw HR exports and climate-survey submissions through data-quality
gates, cleaning and feature derivation, profiling and KPI tables, stratified sampling,
MLlib model training, exact ranking metrics, threshold tuning and repeatable publishing
of predictions. Every operator is a ``DataFrame -> DataFrame`` function that runs on the
executors; only fitted statistics, model parameters and final scalars reach the driver.

Subpackages:

* ``functions`` - column expressions (text cleaning, lenient parsing, labels, bands).
* ``sources``   - reading inputs, writing tables, reports, JDBC loads, model bundles.
* ``operators`` - cleaning, joins, quality checks, profiling, ranking, evaluation,
  feature preparation, models and dashboard queries.
* ``plans``     - the end-to-end jobs built from the operators, one function per job.
* ``streaming`` - Structured Streaming ingestion of survey submissions.
"""

__version__ = "0.1.0"
