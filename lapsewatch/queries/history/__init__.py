"""Point-in-time features, training sets and retraining from production history."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.domain import NETWORK_MODEL, PANEL_KEY
from lapsewatch.models.store import Registry
from lapsewatch.queries import inputs
from lapsewatch.sources.files import join
from lapsewatch.sources.tables import load
