"""Recipe ingestion, text analytics and recommendation on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side Python helpers by value so they are serialized with each task
# and the package only has to be installed on the machine that submits the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
