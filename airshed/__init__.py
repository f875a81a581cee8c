"""airshed: air-quality analytics on Spark.

Hourly weather and pollutant readings from any number of monitoring stations
are decoded, cleaned, scored with the US EPA air-quality index, resampled,
gap-filled, turned into lag features, used to train regressors and forecast
up to 72 hours ahead.  Every operation is a DataFrame-to-DataFrame function
keyed by ``station_id``, so each one partitions by station (or by station and
time bucket) and runs unchanged from one laptop core to a large cluster.
"""

__version__ = "0.1.0"
