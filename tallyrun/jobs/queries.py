"""Queries that run the experiment jobs on a data directory.

``folder`` is the storage root that a job writes to. It defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from tallyrun.operators.layout import ensure_parallelism
from tallyrun.plans.options import ExecutionOptions, read_variants
from tallyrun.plans.sizes import scale_sizes
from tallyrun.sales.rows import prepare_discounted_rows
from tallyrun.session import clone_session
from tallyrun.sources.tables import read_table, table_path
from tallyrun.sources.workspace import new_working_folder

# With these options the CSV input is parsed twice in total instead of once per step.
QUICK_OPTIONS = ExecutionOptions(cache_prefilter=True, broadcast=True, aqe=True)
