"""lanecast: parcel shipment analytics, model training and batch quoting on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` functions:

* ``lanecast.sources``   reading shipment tables, CSV feeds, JDBC, and saved model artifacts
* ``lanecast.functions`` column expressions shared by every job (labels, city keys, dates, distances)
* ``lanecast.operators`` reports, cleaning, geography, calibration and transit-window operators
* ``lanecast.plans``     feature engineering, model training, scoring, quoting and the dashboard bundle
* ``lanecast.streaming`` incremental ingestion and continuously updated carrier metrics
"""

__version__ = "0.1.0"
