"""Where trained models live: one folder for each state of the tables they learn from, with a folder
for each run.

The state is told by the names, sizes and times of the table files and by the code that trains. So
models of other data or of older code are never taken for current ones.
"""

from __future__ import annotations

import hashlib
import inspect
import posixpath
import uuid

from pyspark.sql import SparkSession

from lanecast.session import work_path
from lanecast.sources.tables import table_path

#: The tables that models are trained on.
TRAINING_TABLES = ("shipments", "route_rules")
