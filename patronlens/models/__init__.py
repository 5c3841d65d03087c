"""The purchase (BG/NBD) and spend (Gamma-Gamma) models, and the Spark jobs that fit them.

The formulas follow Fader, Hardie and Lee (2005): "Counting Your Customers the Easy Way", Marketing Science
24(2), and "RFM and CLV", Journal of Marketing Research 42(4).
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the model code ships with each task and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
