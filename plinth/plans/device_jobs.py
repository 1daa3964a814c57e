"""IoT device records: typed binding, hot devices, country summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators.places import sums_nearby
from plinth.operators.schema import conform
from plinth.sources.tables import DEVICE_SCHEMA, load_table

HOT_TEMPERATURE = 25
NEAR_KM = 100
CUBE_KM = 400       # least width of the cubes that devices are compared in
EARTH_KM = 6371


def _devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(load_table(spark, data_dir, "iot_devices"), DEVICE_SCHEMA)


def iot_devices_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device rows bound to the declared record; fails on a missing or narrowed column."""
    return _devices(spark, data_dir)


def device_hot_readings(spark: SparkSession, data_dir: str,
                        min_temp: int = HOT_TEMPERATURE) -> DataFrame:
    """Devices hotter than ``min_temp``: id, temperature, name and country code."""
    return (_devices(spark, data_dir).filter(F.col("temp") > min_temp)
            .select("device_id", "temp", "device_name", "cca3"))


def hot_device_country_averages(spark: SparkSession, data_dir: str,
                                min_temp: int = HOT_TEMPERATURE) -> DataFrame:
    """Mean temperature and humidity of devices hotter than ``min_temp``, per ``cca3``."""
    hot = _devices(spark, data_dir).filter(F.col("temp") > min_temp)
    return hot.groupBy("cca3").agg(
        F.count("*").alias("devices"),
        F.avg("temp").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
    )


def device_low_battery_by_country(spark: SparkSession, data_dir: str,
                                  threshold: int = 2) -> DataFrame:
    """Per country: devices, devices with battery below ``threshold``, and their share."""
    devices = _devices(spark, data_dir)
    return devices.groupBy("cn").agg(
        F.count("*").alias("devices"),
        F.count_if(F.col("battery_level") < threshold).alias("low_battery"),
    ).withColumn("low_share", F.col("low_battery") / F.col("devices"))


def device_status_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and display colour: devices, mean battery level and mean CO2 level."""
    return _devices(spark, data_dir).groupBy("cn", "lcd").agg(
        F.count("*").alias("devices"),
        F.avg("battery_level").alias("avg_battery_level"),
        F.avg("c02_level").alias("avg_c02_level"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the tables registered as views under their names).


def device_temperature_check(spark: SparkSession, data_dir: str, radius_km: float = NEAR_KM) -> DataFrame:
    """Each device's temperature beside the mean of all other devices within ``radius_km``.

    Places become points on a sphere, so that neighbours are found across the poles and the 180th meridian
    too.  Devices at one place are added up first and move as one.
    """
    devices = load_table(spark, data_dir, "iot_devices", DEVICE_SCHEMA).filter(
        "temp is not null and latitude between -90 and 90 and longitude between -180 and 180")
    reach = 2 * math.sin(min(radius_km / EARTH_KM, math.pi) / 2)    # straight through a globe of radius 1
    place = ["latitude", "longitude"]
    lat, lon = (F.radians(c) for c in place)
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places = devices.groupBy(*place).agg(F.count("*").alias("number"), F.sum("temp").alias("total")) \
        .withColumns(point).withColumn("place", F.struct(*place))
    near = sums_nearby(places, reach, CUBE_KM / EARTH_KM).select("place.*", "near", "near_total")
    neighbours = F.col("near") - 1      # a device is no neighbour of its own
    mean = F.when(neighbours > 0, (F.col("near_total") - F.col("temp")) / neighbours)
    return devices.join(near, place).select("device_id", "temp", neighbours.alias("neighbours"), mean.alias(
        "neighbour_temp")).withColumn("difference", F.col("temp") - F.col("neighbour_temp"))


IOT_DEVICES_CONFORMED_SQL = """SELECT device_id, device_name, ip, cca2, cca3, cn, latitude,
       longitude, scale, temp, humidity, battery_level, c02_level, lcd, "timestamp"
FROM iot_devices"""

DEVICE_HOT_READINGS_SQL = """SELECT device_id, temp, device_name, cca3 FROM iot_devices
WHERE temp > 25"""

HOT_DEVICE_COUNTRY_AVERAGES_SQL = """SELECT cca3, count(*) AS devices, avg(temp) AS avg_temp,
       avg(humidity) AS avg_humidity
FROM iot_devices WHERE temp > 25 GROUP BY cca3"""

DEVICE_LOW_BATTERY_BY_COUNTRY_SQL = """SELECT cn, count(*) AS devices,
       count(*) FILTER (WHERE battery_level < 2) AS low_battery,
       count(*) FILTER (WHERE battery_level < 2) / count(*) AS low_share
FROM iot_devices GROUP BY cn"""

DEVICE_STATUS_BY_COUNTRY_SQL = """SELECT cn, lcd, count(*) AS devices,
       avg(battery_level) AS avg_battery_level, avg(c02_level) AS avg_c02_level
FROM iot_devices GROUP BY cn, lcd"""

TEMPERATURE_CHECK_SQL = """WITH placed AS (
  SELECT device_id, temp, radians(latitude) AS lat, radians(longitude) AS lon FROM iot_devices
  WHERE temp IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT a.device_id, any_value(a.temp) AS temp, count(b.device_id) AS neighbours, avg(b.temp) AS neighbour_temp,
       any_value(a.temp) - avg(b.temp) AS difference
FROM placed a LEFT JOIN placed b ON a.device_id <> b.device_id AND b.lat BETWEEN a.lat - 0.0158 AND a.lat + 0.0158
  AND 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
                                    + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 100
GROUP BY a.device_id"""
